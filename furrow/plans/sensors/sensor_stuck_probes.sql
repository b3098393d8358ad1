WITH valid AS (
    SELECT * FROM sensor_readings
    WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms)
            - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY ts_ms) AS island
    FROM valid
)
SELECT sensor_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS readings, temperature
FROM islands
GROUP BY sensor_id, temperature, island
HAVING readings >= 4 AND end_ms - start_ms >= 3600000
