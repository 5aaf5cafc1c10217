name_contract_type, weekday_appr_process_start, flag_last_appl_per_contract, name_cash_loan_purpose,
name_contract_status, name_payment_type, code_reject_reason, name_type_suite, name_client_type,
name_goods_category, name_portfolio, name_product_type, channel_type, name_seller_industry,
name_yield_group, product_combination
