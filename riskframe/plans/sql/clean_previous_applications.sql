SELECT sk_id_prev, sk_id_curr,
    if(isnan(COLUMNS('^days_(first|last|term)')), NULL, nullif(COLUMNS('^days_(first|last|term)'), 365243)),
    if(isnan(amt_application - amt_credit), NULL, amt_application - amt_credit) AS application_credit_diff
FROM previous_application
