SELECT '2024-01-' || lpad(CAST(1 + l_orderkey % 30 AS STRING), 2, '0') AS FL_DATE,
       l_returnflag || l_linestatus AS OP_UNIQUE_CARRIER,
       CASE WHEN l_partkey % 97 = 0 THEN NULL
            WHEN l_partkey % 7 = 0 THEN ' n' || CAST(l_partkey AS STRING) || ' '
            ELSE 'N' || CAST(l_partkey AS STRING) END AS TAIL_NUM,
       'AP' || chr(CAST(65 + (l_partkey + l_suppkey) % 25 AS INT)) AS ORIGIN,
       'AP' || chr(CAST(65 + (l_partkey + l_suppkey + l_linenumber) % 25 AS INT)) AS DEST,
       CASE WHEN l_orderkey % 53 <> 0 THEN hhmm END AS DEP_TIME,
       CASE WHEN l_orderkey % 101 = 0 THEN NULL
            WHEN l_orderkey % 103 = 0 THEN 2400 ELSE hhmm END AS CRS_DEP_TIME,
       CASE WHEN l_orderkey % 53 <> 0 THEN l_quantity - 10 END AS DEP_DELAY,
       CASE WHEN l_orderkey % 53 <> 0 THEN l_quantity - 15 END AS ARR_DELAY
FROM (SELECT *, CAST(floor(l_extendedprice) % 24 * 100 + l_partkey % 60 AS INT) AS hhmm
      FROM lineitem) l
