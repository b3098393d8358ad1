WITH records AS (
    SELECT 'transaction_records' AS topic, record_key, partition_id FROM transaction_records
    UNION ALL SELECT 'sales_json_records', record_key, partition_id FROM sales_json_records
    UNION ALL SELECT 'sales_avro_records', record_key, partition_id FROM sales_avro_records
    UNION ALL SELECT 'sales_csv_records', record_key, partition_id FROM sales_csv_records
    UNION ALL SELECT 'sensor_records', record_key, partition_id FROM sensor_records
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, record_key))::INT AS rank_no,
       record_key, count(*) AS records,
       count(*) / (sum(count(*)) OVER (PARTITION BY topic))::DOUBLE AS record_share,
       count(DISTINCT partition_id) AS shards
FROM records
WHERE record_key IS NOT NULL
GROUP BY topic, record_key
QUALIFY rank_no <= 10
