WITH flagged AS (
    SELECT sensor_id, temperature, try_cast(round(t.humidity::DOUBLE) AS INT) AS humidity, status, ts_ms, arrived_at,
           sensor_id IS NULL OR temperature IS NULL OR t.humidity IS NULL OR status IS NULL OR ts_ms IS NULL
               AS has_null,
           coalesce(length(sensor_id) > 50 OR length(status) > 20, false) AS too_long,
           coalesce(NOT isfinite(temperature) OR round(t.humidity::DOUBLE) NOT BETWEEN -2147483648 AND 2147483647, false)
               AS bad_number,
           sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND count(*) OVER (PARTITION BY sensor_id, ts_ms) > 1
               AS duplicate_key
    FROM sensor_telemetry AS t
)
SELECT *, NOT (has_null OR too_long OR bad_number OR duplicate_key) AS loadable
FROM flagged
