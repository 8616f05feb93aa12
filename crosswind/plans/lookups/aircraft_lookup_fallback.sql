-- uses: register_entries
SELECT tail_std, manufacturer, model, typecode FROM register_entries
WHERE tail_std IS NOT NULL AND registry = 'global'
QUALIFY row_number() OVER (PARTITION BY tail_std ORDER BY row_ord) = 1
