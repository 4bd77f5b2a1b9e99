-- Revenue per market and ISO fiscal period of delivered or shipped current lines.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day, upper(trim(order_status, ' ')) AS status FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)),
     w AS (SELECT DISTINCT fiscal_year, period, week, week_start, week_end FROM fiscal_calendar WHERE calendar_id = 'ISO')
SELECT l.market, w.fiscal_year, w.period, count(*) AS lines, count(DISTINCT l.customer_id) AS customers,
       CAST(sum(l.total_amount) AS DECIMAL(28,2)) AS revenue
FROM l JOIN w ON l.order_day BETWEEN w.week_start AND w.week_end
WHERE l.status IN ('DELIVERED', 'SHIPPED')
GROUP BY l.market, w.fiscal_year, w.period
