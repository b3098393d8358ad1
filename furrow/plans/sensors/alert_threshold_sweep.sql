WITH limits AS (
    SELECT max_temperature::INT AS max_temperature, unnest([10, 15, 20, 25, 30]) AS min_humidity
    FROM range(30, 41) AS temperatures(max_temperature)
)
SELECT max_temperature, min_humidity, count(arrived_at) AS alerts, count(DISTINCT sensor_id) AS sensors
FROM limits
LEFT JOIN sensor_telemetry ON (temperature > max_temperature AND NOT isnan(temperature)) OR humidity < min_humidity
GROUP BY ALL
