WITH valid AS (
    SELECT * FROM sensor_readings
    WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), intervals AS (
    SELECT sensor_id, ts_ms AS start_ms, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS end_ms
    FROM valid
    QUALIFY end_ms IS NOT NULL
), rhythms AS (
    SELECT sensor_id, list_sort(list(end_ms - start_ms))[(count(*) + 1) // 2] AS usual_ms
    FROM intervals
    GROUP BY sensor_id
)
SELECT *
FROM intervals JOIN rhythms USING (sensor_id)
WHERE end_ms - start_ms > greatest(3 * usual_ms, 600000)
