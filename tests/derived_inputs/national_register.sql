SELECT p_partkey AS row_ord, 'N' || CAST(p_partkey AS STRING) AS n_number,
       CAST(p_size AS STRING) AS mfr_mdl_code, upper(p_brand) AS mfr_name
FROM part WHERE p_partkey % 4 = 0
