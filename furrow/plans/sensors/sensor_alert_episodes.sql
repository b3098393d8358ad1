WITH valid AS (
    SELECT * FROM sensor_readings
    WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), numbered AS (
    SELECT *, count(*) FILTER (temperature <= 35 AND humidity >= 20) OVER series AS calm_readings_so_far,
           lead(ts_ms) OVER series AS next_ms
    FROM valid
    WINDOW series AS (PARTITION BY sensor_id ORDER BY ts_ms)
)
SELECT sensor_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS readings,
       max(temperature) AS max_temperature, min(humidity) AS min_humidity, last(next_ms ORDER BY ts_ms) AS recovered_ms
FROM numbered
WHERE temperature > 35 OR humidity < 20
GROUP BY sensor_id, calm_readings_so_far
