WITH valid AS (
    SELECT * FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), heard AS (
    SELECT sensor_id, last_seen, lead(last_seen) OVER (PARTITION BY sensor_id ORDER BY last_seen) AS resumed_at
    FROM (SELECT DISTINCT sensor_id, arrived_at AS last_seen FROM valid)
)
SELECT *
FROM heard
WHERE coalesce(resumed_at, (SELECT max(arrived_at) FROM sensor_telemetry)) > last_seen + INTERVAL 2 HOUR
