-- Lines in June 2026, plus May 2026 while 2026-06-05 is on or before June's 7th ISO workday.
WITH l AS (SELECT order_id, line_no, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)),
     wd AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM fiscal_calendar
            WHERE calendar_id = 'ISO' AND is_workday AND date_trunc('month', day) = DATE '2026-06-01'),
     m AS (SELECT DATE '2026-06-01' AS month
           UNION ALL SELECT DATE '2026-05-01' FROM wd WHERE n = 7 AND DATE '2026-06-05' <= day)
SELECT order_id, line_no, order_day, strftime(order_day, '%Y%m') AS period_key
FROM l WHERE CAST(date_trunc('month', order_day) AS DATE) IN (SELECT month FROM m)
