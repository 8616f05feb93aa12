SELECT p_partkey AS row_ord, 'n' || CAST(p_partkey AS STRING) || ' ' AS registration,
       CASE WHEN p_partkey % 17 <> 0 THEN p_brand END AS manufacturericao,
       p_name AS model, p_type AS typecode
FROM part WHERE p_partkey % 9 <> 0
UNION ALL
SELECT 1000000 + p_partkey, 'N' || CAST(p_partkey AS STRING), 'LATER', p_name, p_type
FROM part WHERE p_partkey % 9 = 1
