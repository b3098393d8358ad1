WITH RECURSIVE alerts AS (
    SELECT sensor_id, arrived_at
    FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND ((temperature > 35 AND NOT isnan(temperature)) OR humidity < 20)
), notifications AS (
    SELECT sensor_id, min(arrived_at) AS notified_at FROM alerts GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, min(arrived_at)
    FROM notifications JOIN alerts USING (sensor_id)
    WHERE epoch_us(arrived_at) - epoch_us(notified_at) >= 3600000000
    GROUP BY sensor_id
)
SELECT n.sensor_id, n.notified_at, count(*) AS alerts
FROM alerts AS a
ASOF JOIN notifications AS n ON n.sensor_id = a.sensor_id AND n.notified_at <= a.arrived_at
GROUP BY ALL
