-- Every payment with NULL for NaN, and with its coverage and delay.
SELECT *,
    nullif(amt_payment / amt_instalment, 'NaN') AS payment_perc,
    amt_instalment - amt_payment AS payment_diff,
    CASE WHEN days_entry_payment > days_instalment THEN days_entry_payment - days_instalment ELSE 0 END AS dpd,
    CASE WHEN days_entry_payment < days_instalment THEN days_instalment - days_entry_payment ELSE 0 END AS dbd
FROM (
    SELECT sk_id_curr, sk_id_prev, num_instalment_number,
        if(isnan(COLUMNS('^amt_|^days_|version$')), NULL, COLUMNS('^amt_|^days_|version$'))
    FROM installments_payments
)
