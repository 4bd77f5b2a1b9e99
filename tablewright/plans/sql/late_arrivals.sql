-- Distinct rows per market and UTC arrival day, with lateness over 24 hours.
WITH d AS (SELECT DISTINCT * FROM order_feed),
     h AS (SELECT market, CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_day,
                  (epoch_us(ingested_at) - epoch_us(event_time)) / 3600000000.0 AS hrs FROM d)
SELECT market, arrival_day, count(*) AS rows, count(*) FILTER (WHERE hrs > 24) AS late_rows,
       max(hrs) AS max_late_hours,
       CAST(count(*) FILTER (WHERE hrs > 24) AS DOUBLE) / count(*) AS late_share
FROM h GROUP BY market, arrival_day
