-- Per market and month: lines whose current version landed after the month's closing day, then and now.
WITH v AS (SELECT DISTINCT order_id, line_no, market, order_date, total_amount, event_time, CAST(ingested_at AS DATE) AS landed FROM order_feed),
     c AS (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_trunc('month', try_strptime(order_date, '%Y-%m-%d')) AS DATE) END AS order_month
           FROM (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)),
     w AS (SELECT day, CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE) AS order_month
           FROM (SELECT DISTINCT day FROM fiscal_calendar WHERE calendar_id = 'ISO' AND is_workday)
           QUALIFY row_number() OVER (PARTITION BY date_trunc('month', day) ORDER BY day) = 7),
     l AS (SELECT c.*, w.day AS closes FROM c JOIN w USING (order_month) WHERE c.landed > w.day),
     p AS (SELECT l.market, l.order_month, l.total_amount AS now,
                  (SELECT count(*) FROM v WHERE v.order_id = l.order_id AND v.line_no = l.line_no AND v.landed <= l.closes) AS versions,
                  (SELECT arg_max(coalesce(v.total_amount, 0), v.event_time) FROM v WHERE v.order_id = l.order_id AND v.line_no = l.line_no AND v.landed <= l.closes) AS before
           FROM l)
SELECT market, order_month, count(*) AS lines, count(*) FILTER (versions = 0) AS new_lines,
       CAST(sum(coalesce(before, 0)) AS DECIMAL(28, 2)) AS closed_amount,
       CAST(sum(coalesce(now, 0)) AS DECIMAL(28, 2)) AS current_amount
FROM p GROUP BY market, order_month
