WITH alerts AS (
    SELECT sensor_id, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS pause_ms
    FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND ((temperature > 35 AND NOT isnan(temperature)) OR humidity < 20)
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS session_no
    FROM alerts
)
SELECT sensor_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS alerts
FROM numbered
GROUP BY sensor_id, session_no
