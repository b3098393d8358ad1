WITH valid AS (
    SELECT * FROM sensor_readings
    WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), held AS (
    SELECT *, least(lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms), ts_ms + 3600000) AS until_ms,
           (ts_ms // 86400000 + 1) * 86400000 AS midnight_ms
    FROM valid
), portions AS (
    SELECT *, ts_ms AS from_ms, least(until_ms, midnight_ms) - ts_ms AS ms FROM held
    UNION ALL
    SELECT *, midnight_ms, until_ms - midnight_ms FROM held WHERE until_ms > midnight_ms
)
SELECT sensor_id, make_timestamp(from_ms * 1000)::DATE AS reading_date, sum(ms)::BIGINT AS covered_ms,
       sum(if(temperature > 35, ms, 0))::BIGINT AS hot_ms, sum(if(humidity < 20, ms, 0))::BIGINT AS dry_ms
FROM portions
GROUP BY ALL
