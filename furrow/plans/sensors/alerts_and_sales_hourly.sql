WITH valid AS (
    SELECT * FROM sensor_readings
    WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), fields AS (
    SELECT to_timestamp(ts_ms // 3600000 * 3600) AS hour_start, count(DISTINCT sensor_id) AS sensors,
           count(DISTINCT sensor_id) FILTER (temperature > 35) AS hot_sensors,
           count(DISTINCT sensor_id) FILTER (humidity < 20) AS dry_sensors
    FROM valid
    GROUP BY ALL
), shop AS (
    SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS sale_count,
           sum(price::DECIMAL(28, 2) * quantity) AS revenue
    FROM sales_transactions
    GROUP BY ALL
)
SELECT hour_start, coalesce(sensors, 0) AS sensors, coalesce(hot_sensors, 0) AS hot_sensors,
       coalesce(dry_sensors, 0) AS dry_sensors, coalesce(sale_count, 0) AS sale_count, coalesce(revenue, 0) AS revenue
FROM fields FULL JOIN shop USING (hour_start)
