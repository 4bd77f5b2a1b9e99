-- Each current line's ISO week, found by the range week_start <= day <= week_end.
WITH l AS (SELECT order_id, line_no, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)),
     w AS (SELECT DISTINCT fiscal_year, period, week, week_start, week_end FROM fiscal_calendar WHERE calendar_id = 'ISO')
SELECT l.order_id, l.line_no, l.order_day, w.fiscal_year, w.period, w.week,
       CASE WHEN w.week = 53 THEN 5 ELSE w.week % 4 END AS week_in_period
FROM l LEFT JOIN w ON l.order_day BETWEEN w.week_start AND w.week_end
