WITH valid AS (
    SELECT * FROM sensor_readings
    WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), points AS (
    SELECT DISTINCT sensor_id, (ts_ms // 900000 + unnest(range(9))) * 900000 AS grid_ms FROM valid
), bracketed AS (
    SELECT p.sensor_id, p.grid_ms, a, b, coalesce((p.grid_ms - a.ts_ms) / nullif(b.ts_ms - a.ts_ms, 0), 0) AS progress
    FROM points AS p
    ASOF JOIN valid AS a ON a.sensor_id = p.sensor_id AND a.ts_ms <= p.grid_ms
    ASOF JOIN valid AS b ON b.sensor_id = p.sensor_id AND b.ts_ms >= p.grid_ms
    WHERE b.ts_ms - a.ts_ms <= 7200000
)
SELECT sensor_id, grid_ms,
       a.temperature::DOUBLE + (b.temperature::DOUBLE - a.temperature::DOUBLE) * progress AS temperature,
       a.humidity + (b.humidity - a.humidity) * progress AS humidity, progress > 0 AS interpolated
FROM bracketed
