WITH valid AS (
    SELECT * FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
)
SELECT a.sensor_id, a.ts_ms, min(c.ts_ms) AS confirmed_ms
FROM (SELECT * FROM valid WHERE temperature > 35 OR humidity < 20) AS a
LEFT JOIN (SELECT * FROM valid WHERE status = 'CRITICAL') AS c
    ON c.sensor_id = a.sensor_id AND c.ts_ms BETWEEN a.ts_ms AND a.ts_ms + 1800000
GROUP BY ALL
