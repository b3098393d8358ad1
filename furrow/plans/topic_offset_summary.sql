WITH records AS (
    SELECT 'transaction_records' AS topic, * REPLACE (octet_length(payload) AS payload) FROM transaction_records
    UNION ALL SELECT 'sales_json_records', * REPLACE (strlen(payload) AS payload) FROM sales_json_records
    UNION ALL SELECT 'sales_avro_records', * REPLACE (octet_length(payload) AS payload) FROM sales_avro_records
    UNION ALL SELECT 'sales_csv_records', * REPLACE (strlen(payload) AS payload) FROM sales_csv_records
    UNION ALL SELECT 'sensor_records', * REPLACE (octet_length(payload) AS payload) FROM sensor_records
)
SELECT topic, partition_id, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       max(record_offset) - min(record_offset) + 1 - count(*) AS skipped_offsets,
       count(*) - count(record_key) AS null_keys, count(*) - count(payload) AS null_payloads,
       coalesce(sum(payload), 0)::BIGINT AS payload_bytes, max(arrived_at) AS last_arrival
FROM records
GROUP BY topic, partition_id
