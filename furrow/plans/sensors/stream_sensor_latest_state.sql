WITH valid AS (
    SELECT * FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
)
SELECT sensor_id, ts_ms, temperature, humidity, temperature > 35 OR humidity < 20 AS in_alert
FROM valid
WINDOW newest_first AS (PARTITION BY sensor_id ORDER BY ts_ms DESC, arrived_at DESC, temperature DESC, humidity DESC)
QUALIFY row_number() OVER newest_first = 1
