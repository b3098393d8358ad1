WITH banded AS (
    SELECT sensor_id, ts_ms, epoch_us(arrived_at) AS arrived_us, (arrived_us - ts_ms::HUGEINT * 1000) / 1e6 AS delay,
           CASE WHEN ts_ms IS NULL OR ts_ms < epoch_ms(TIMESTAMP '2000-01-01')
                     OR ts_ms >= epoch_ms(TIMESTAMP '2100-01-01') THEN 'no_time'
                WHEN delay < 0 THEN 'ahead'
                WHEN delay <= 1 THEN 'to_1s'
                WHEN delay <= 60 THEN 'to_1m'
                WHEN delay <= 120 THEN 'to_2m'
                WHEN delay <= 3600 THEN 'to_1h'
                WHEN delay <= 86400 THEN 'to_1d'
                ELSE 'over_1d' END AS band,
           if(sensor_id IS NOT NULL AND band NOT IN ('no_time', 'ahead'), ts_ms, NULL) AS comparable_ms
    FROM sensor_telemetry
), compared AS (
    SELECT band, max(comparable_ms) OVER earlier > comparable_ms AS is_overtaken
    FROM banded
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY arrived_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT band, count(*) AS readings, count(*) FILTER (is_overtaken) AS out_of_order
FROM compared
GROUP BY band
