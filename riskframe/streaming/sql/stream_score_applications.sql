SELECT sk_id_curr, target AS score FROM ({{score_new_applications}}) SEMI JOIN application_test USING (sk_id_curr)
