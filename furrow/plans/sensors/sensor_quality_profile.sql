WITH verdicts AS (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
           unnest(['sensor_id', 'temperature', 'humidity', 'status', 'ts_ms']) AS field,
           unnest([
               regexp_full_match(sensor_id, 'sensor_[1-9]{3,}'),
               temperature BETWEEN -10 AND 50,
               humidity BETWEEN 10 AND 90,
               status IN ('OK', 'WARNING', 'CRITICAL'),
               ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
           ]) AS is_valid
    FROM sensor_telemetry
)
SELECT arrival_date, field, count(*) AS readings, count(*) - count(is_valid) AS null_count,
       count(*) FILTER (NOT is_valid) AS invalid_count
FROM verdicts
GROUP BY ALL
