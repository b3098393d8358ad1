SELECT CASE WHEN status IS NULL THEN 'missing' WHEN status IN ('OK', 'WARNING', 'CRITICAL') THEN status
            ELSE 'other' END AS status_group,
       CASE WHEN hot AND dry THEN 'both' WHEN hot THEN 'hot' WHEN dry THEN 'dry' ELSE 'none' END AS alert_kind,
       count(*) AS readings, count(DISTINCT sensor_id) AS sensors
FROM (SELECT *, temperature > 35 AND NOT isnan(temperature) AS hot, humidity < 20 AS dry FROM sensor_telemetry)
GROUP BY ALL
