WITH valid AS (
    SELECT * FROM sensor_readings
    WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 10 AND 90
      AND ts_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND ts_ms < epoch_ms(TIMESTAMP '2100-01-01')
), neighbourhoods AS (
    SELECT *, list_sort(list(temperature) OVER five) AS temperatures
    FROM valid
    WINDOW five AS (PARTITION BY sensor_id ORDER BY ts_ms ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT sensor_id, ts_ms, temperature, temperatures[3] AS median_temperature,
       temperature > 35 AND median_temperature <= 35 AS false_alert
FROM neighbourhoods
WHERE len(temperatures) = 5 AND abs(temperature::DOUBLE - median_temperature::DOUBLE) > 5
