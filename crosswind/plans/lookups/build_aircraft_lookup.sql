-- uses: register_entries
SELECT tail_std, manufacturer, model, typecode, registry FROM register_entries
WHERE tail_std IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tail_std ORDER BY registry = 'global', row_ord) = 1
