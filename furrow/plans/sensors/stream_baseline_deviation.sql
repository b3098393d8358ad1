WITH valid AS (
    SELECT *, ts_ms // 3600000 % 24 AS hour_of_day
    FROM (SELECT * FROM sensor_telemetry UNION ALL BY NAME SELECT * FROM sensor_readings)
    WHERE sensor_id IS NOT NULL AND temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), baselines AS (
    -- The archived readings are those without an arrival time.
    SELECT sensor_id, hour_of_day, avg(temperature) AS usual, stddev_samp(temperature) AS deviation
    FROM valid
    WHERE arrived_at IS NULL
    GROUP BY ALL
    HAVING count(*) >= 5 AND count(DISTINCT temperature) > 1
)
SELECT sensor_id, ts_ms, temperature, (temperature - usual) / deviation AS z_score
FROM valid JOIN baselines USING (sensor_id, hour_of_day)
WHERE arrived_at IS NOT NULL AND abs(z_score) > 4
