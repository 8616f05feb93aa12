SELECT 100 + n_nationkey AS row_ord,
       CASE WHEN n_nationkey = 22 THEN 'A00022'
            ELSE CAST(720000 + n_nationkey AS STRING) END AS USAF,
       CASE WHEN n_nationkey = 23 THEN '99999'
            ELSE lpad(CAST(3000 + n_nationkey AS STRING), 5, '0') END AS WBAN,
       CASE WHEN n_nationkey = 24 THEN 'CA' ELSE 'US' END AS CTRY,
       CASE WHEN n_nationkey = 21 THEN 'PAP' ELSE 'KAP' END || chr(65 + n_nationkey) AS ICAO
FROM nation
UNION ALL
SELECT n_nationkey, CAST(730000 + n_nationkey AS STRING), '04000', 'US',
       'KAP' || chr(65 + n_nationkey)
FROM nation WHERE n_nationkey < 5
