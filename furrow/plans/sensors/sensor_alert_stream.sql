SELECT *
FROM sensor_telemetry
WHERE (temperature > 35 AND NOT isnan(temperature)) OR humidity < 20
