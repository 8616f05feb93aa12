WITH archives AS MATERIALIZED (
    SELECT * FROM flight_archives
), picks AS (
    SELECT data_year, data_month, volume_id, archive_name, dataset, octet_length(zip_bytes)::BIGINT AS size_bytes
    FROM archives
    WHERE zip_bytes <> ''::BLOB AND dataset IN ('reporting', 'marketing')
    QUALIFY row_number() OVER (PARTITION BY data_year, data_month, volume_id ORDER BY dataset = 'marketing') = 1
)
SELECT data_year, data_month, volume_id, archive_name, dataset, size_bytes, archive_name IS NULL AS missing
FROM (SELECT DISTINCT data_year, data_month, volume_id FROM archives)
LEFT JOIN picks USING (data_year, data_month, volume_id)
