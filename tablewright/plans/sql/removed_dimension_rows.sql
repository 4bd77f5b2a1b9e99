-- Rows of each snapshot missing from the market's next snapshot, as multisets.
WITH d AS (SELECT DISTINCT market, snapshot_date FROM dim_snapshots),
     n AS (SELECT market, snapshot_date, lead(snapshot_date) OVER (PARTITION BY market ORDER BY snapshot_date) AS nxt FROM d)
SELECT s.market, n.nxt AS snapshot_date, s.customer_id, s.customer_name, s.city, s.country, s.tier
FROM dim_snapshots s JOIN n ON s.market = n.market AND s.snapshot_date = n.snapshot_date
WHERE n.nxt IS NOT NULL
EXCEPT ALL
SELECT market, snapshot_date, customer_id, customer_name, city, country, tier FROM dim_snapshots
