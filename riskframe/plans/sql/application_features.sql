SELECT derived.* EXCLUDE (origin, deviation),
    coalesce(deviation, avg(deviation) OVER ()) AS ext_sources_std,
    [
        'name_contract_type_' || coalesce(name_contract_type, 'nan'),
        'code_gender_' || coalesce(code_gender, 'nan'),
        'flag_own_car_' || coalesce(flag_own_car, 'nan'),
        'flag_own_realty_' || coalesce(flag_own_realty, 'nan'),
        'name_type_suite_' || coalesce(name_type_suite, 'nan'),
        'name_income_type_' || coalesce(name_income_type, 'nan'),
        'name_education_type_' || coalesce(name_education_type, 'nan'),
        'name_family_status_' || coalesce(name_family_status, 'nan'),
        'name_housing_type_' || coalesce(name_housing_type, 'nan'),
        'occupation_type_' || coalesce(occupation_type, 'nan'),
        'weekday_appr_process_start_' || coalesce(weekday_appr_process_start, 'nan'),
        'organization_type_' || coalesce(organization_type, 'nan'),
        'fondkapremont_mode_' || coalesce(fondkapremont_mode, 'nan'),
        'housetype_mode_' || coalesce(housetype_mode, 'nan'),
        'wallsmaterial_mode_' || coalesce(wallsmaterial_mode, 'nan'),
        'emergencystate_mode_' || coalesce(emergencystate_mode, 'nan')
    ] AS indicators
FROM ({{application_ratios}}) derived JOIN ({{applications}}) USING (sk_id_curr)
