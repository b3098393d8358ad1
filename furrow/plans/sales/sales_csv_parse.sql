WITH split AS (
    SELECT partition_id, record_offset, string_split(payload, ',') AS fields FROM sales_csv_records
), candidates AS (
    SELECT *,
           [if(regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(f AS DECIMAL(10, 2)), NULL) FOR f IN fields]
               AS prices,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS INT), NULL) FOR f IN fields] AS quantities
    FROM split
), typed AS (
    SELECT partition_id, record_offset,
           CASE WHEN prices[4] IS NOT NULL AND quantities[5] IS NOT NULL THEN 'price_first'
                WHEN quantities[4] IS NOT NULL AND prices[5] IS NOT NULL THEN 'quantity_first'
                ELSE 'bad' END AS layout,
           fields[1] AS transaction_id, fields[2] AS product_id, fields[3] AS category,
           CASE layout WHEN 'price_first' THEN quantities[5] WHEN 'quantity_first' THEN quantities[4] END AS quantity,
           CASE layout WHEN 'price_first' THEN prices[4] WHEN 'quantity_first' THEN prices[5] END AS price
    FROM candidates
)
SELECT *, coalesce(price::DECIMAL(28, 2) * quantity, 0) AS revenue
FROM typed
