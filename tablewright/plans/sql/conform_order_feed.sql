-- Order lines cast to the curated types; bad values become NULL.
SELECT order_id, line_no, customer_id, market, store_id, sku, quantity,
       CAST(ROUND(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS unit_price,
       total_amount,
       upper(trim(order_status, ' ')) AS status,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       CASE WHEN regexp_full_match(required_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(required_date, '%Y-%m-%d') AS DATE) END AS required_date,
       CASE WHEN regexp_full_match(shipped_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(shipped_date, '%Y-%m-%d') AS DATE) END AS shipped_date,
       event_time, ingested_at
FROM order_feed
