WITH records AS (
    SELECT 'transaction_records' AS topic, arrived_at FROM transaction_records
    UNION ALL SELECT 'sales_json_records', arrived_at FROM sales_json_records
    UNION ALL SELECT 'sales_avro_records', arrived_at FROM sales_avro_records
    UNION ALL SELECT 'sales_csv_records', arrived_at FROM sales_csv_records
    UNION ALL SELECT 'sensor_records', arrived_at FROM sensor_records
), minutes AS (
    SELECT topic, date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS minute_start, count(*) AS arrivals
    FROM records
    GROUP BY ALL
)
SELECT topic, minute_start::DATE AS arrival_date, sum(arrivals)::BIGINT AS records,
       first(minute_start ORDER BY arrivals DESC, minute_start) AS peak_start, max(arrivals) AS peak_records
FROM minutes
GROUP BY ALL
