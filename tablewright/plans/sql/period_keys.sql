-- Period keys of each current line and the month before its market's earliest month.
WITH l AS (SELECT order_id, line_no, market, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)),
     k AS (SELECT * FROM l WHERE order_day IS NOT NULL)
SELECT order_id, line_no, market, strftime(order_day, '%Y%m') AS period_yyyymm,
       strftime(order_day, '%Y') || lpad(CAST(month(order_day) AS VARCHAR), 3, '0') AS period_yyyy0mm,
       strftime(min(order_day) OVER (PARTITION BY market) - INTERVAL 1 MONTH, '%Y%m') AS previous_period
FROM k
