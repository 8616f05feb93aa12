SELECT nullif(upper(regexp_replace(tail, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')), '') AS tail_std, * EXCLUDE (tail)
FROM (
    SELECT n_number AS tail, mfr_name AS manufacturer, mfr_mdl_code AS model, NULL::VARCHAR AS typecode,
        'national' AS registry, row_ord, listed_on
    FROM registry_national
    UNION ALL
    SELECT registration, manufacturericao, model, typecode, 'global', row_ord, listed_on FROM registry_global
)
