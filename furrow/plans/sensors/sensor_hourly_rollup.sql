WITH valid AS (
    SELECT * FROM sensor_readings
    WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
)
SELECT sensor_id, to_timestamp(ts_ms // 3600000 * 3600) AS hour_start,
       count(*) AS readings, count(*) FILTER (temperature > 35 OR humidity < 20) AS alerts,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity, avg(humidity) AS mean_humidity
FROM valid
GROUP BY ALL
