"""Names, keys and declared column types of the lender's source tables."""

from __future__ import annotations

APPLICANT_KEY = "sk_id_curr"
CREDIT_KEY = "sk_id_bureau"
LOAN_KEY = "sk_id_prev"
LABEL = "target"

TRAIN = "application_train"
TEST = "application_test"
BUREAU = "bureau"
BALANCES = "bureau_balance"
PREVIOUS = "previous_application"
PAYMENTS = "installments_payments"
RAW_BUREAU_CSV = "bureau_csv"
SAVED_MODELS = "model_nodes"

# The train and test application tables combined.
APPLICATION = "application"
APPLICATION_TABLES = (TRAIN, TEST)
HISTORY_TABLES = (BUREAU, BALANCES, PREVIOUS, PAYMENTS)
SOURCE_TABLES = APPLICATION_TABLES + HISTORY_TABLES

# Day offset used in the source data for a missing date.
MISSING_DATE_SENTINEL = 365243

EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
SCHEDULE_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)


def _declare_columns(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(" ".join(names).split(), sql_type)


_HOUSING_MEASURES = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances floorsmax
    floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()

_APPLICATION_TYPES = {
    APPLICANT_KEY: "BIGINT",
    LABEL: "INT",
    **_declare_columns(
        "STRING",
        "name_contract_type code_gender flag_own_car flag_own_realty name_type_suite name_income_type",
        "name_education_type name_family_status name_housing_type occupation_type weekday_appr_process_start",
        "organization_type fondkapremont_mode housetype_mode wallsmaterial_mode emergencystate_mode",
    ),
    **_declare_columns(
        "INT",
        "cnt_children days_birth days_employed days_id_publish hour_appr_process_start",
        "region_rating_client region_rating_client_w_city",
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
        "reg_region_not_live_region reg_region_not_work_region live_region_not_work_region",
        "reg_city_not_live_city reg_city_not_work_city live_city_not_work_city",
        *(f"flag_document_{number}" for number in range(2, 22)),
    ),
    **_declare_columns(
        "DOUBLE",
        "amt_income_total amt_credit amt_annuity amt_goods_price cnt_fam_members own_car_age",
        "days_registration days_last_phone_change region_population_relative totalarea_mode",
        *EXTERNAL_SCORE_COLUMNS,
        *(
            f"{measure}_{stat}"
            for measure in _HOUSING_MEASURES
            for stat in ("avg", "mode", "medi")
        ),
        *(
            f"{prefix}_{days}_cnt_social_circle"
            for prefix in ("obs", "def")
            for days in (30, 60)
        ),
        *(
            f"amt_req_credit_bureau_{period}"
            for period in ("hour", "day", "week", "mon", "qrt", "year")
        ),
    ),
}

# Column order matches the bureau's source files.
BUREAU_TYPES = {
    CREDIT_KEY: "BIGINT",
    APPLICANT_KEY: "BIGINT",
    "credit_active": "STRING",
    "credit_currency": "STRING",
    "days_credit": "INT",
    "credit_day_overdue": "INT",
    "days_credit_enddate": "DOUBLE",
    "days_enddate_fact": "DOUBLE",
    "amt_credit_max_overdue": "DOUBLE",
    "amt_credit_sum": "DOUBLE",
    "amt_credit_sum_debt": "DOUBLE",
    "amt_credit_sum_limit": "DOUBLE",
    "amt_credit_sum_overdue": "DOUBLE",
    "credit_type": "STRING",
    "days_credit_update": "INT",
}

_PREVIOUS_TYPES = {
    **_declare_columns("BIGINT", LOAN_KEY, APPLICANT_KEY),
    **_declare_columns("INT", "hour_appr_process_start days_decision"),
    **_declare_columns(
        "DOUBLE",
        "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        "rate_down_payment cnt_payment",
        *SCHEDULE_DAY_COLUMNS,
    ),
    **_declare_columns(
        "STRING",
        "name_contract_status name_contract_type weekday_appr_process_start flag_last_appl_per_contract",
        "name_cash_loan_purpose name_payment_type code_reject_reason name_type_suite name_client_type",
        "name_goods_category name_portfolio name_product_type channel_type name_seller_industry",
        "name_yield_group product_combination",
    ),
}

_PAYMENT_TYPES = {
    **_declare_columns("BIGINT", APPLICANT_KEY, LOAN_KEY),
    **_declare_columns("INT", "num_instalment_number"),
    **_declare_columns(
        "DOUBLE",
        "num_instalment_version days_instalment days_entry_payment amt_instalment amt_payment",
    ),
}

DECLARED_TYPES = {
    TRAIN: _APPLICATION_TYPES,
    TEST: _APPLICATION_TYPES,
    BUREAU: BUREAU_TYPES,
    BALANCES: {CREDIT_KEY: "BIGINT", "months_balance": "INT", "status": "STRING"},
    PREVIOUS: _PREVIOUS_TYPES,
    PAYMENTS: _PAYMENT_TYPES,
}
