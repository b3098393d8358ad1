SELECT DISTINCT sensor_id, temperature, humidity, status, ts_ms
FROM sensor_telemetry
WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL
