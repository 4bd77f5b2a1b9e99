-- Keys occurring more than once, with distinct versions and exact repeats.
SELECT order_id, line_no, count(*) AS rows, count(DISTINCT event_time) AS versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed d
                   WHERE d.order_id = f.order_id AND d.line_no = f.line_no)) AS repeated_rows
FROM order_feed f
GROUP BY order_id, line_no
HAVING count(*) > 1
