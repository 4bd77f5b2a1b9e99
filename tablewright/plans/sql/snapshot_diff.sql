-- Multiset differences between consecutive snapshots per market.
WITH s AS (SELECT market, snapshot_date, customer_id, customer_name, city, country, tier, count(*) AS n
           FROM dim_snapshots GROUP BY ALL),
     d AS (SELECT DISTINCT market, snapshot_date FROM dim_snapshots),
     dp AS (SELECT market, snapshot_date, lag(snapshot_date) OVER (PARTITION BY market ORDER BY snapshot_date) AS prev FROM d),
     cur AS (SELECT dp.market, dp.snapshot_date, dp.prev, s.customer_id, s.customer_name, s.city, s.country, s.tier, s.n
             FROM dp JOIN s ON s.market = dp.market AND s.snapshot_date = dp.snapshot_date),
     prv AS (SELECT dp.market, dp.snapshot_date, s.customer_id, s.customer_name, s.city, s.country, s.tier, s.n
             FROM dp JOIN s ON s.market = dp.market AND s.snapshot_date = dp.prev),
     j AS (SELECT coalesce(c.market, p.market) AS market, coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date,
                  coalesce(c.n, 0) AS cn, coalesce(p.n, 0) AS pn
           FROM cur c FULL OUTER JOIN prv p ON c.market = p.market AND c.snapshot_date = p.snapshot_date
             AND c.customer_id IS NOT DISTINCT FROM p.customer_id AND c.customer_name IS NOT DISTINCT FROM p.customer_name
             AND c.city IS NOT DISTINCT FROM p.city AND c.country IS NOT DISTINCT FROM p.country AND c.tier IS NOT DISTINCT FROM p.tier),
     agg AS (SELECT market, snapshot_date, sum(greatest(cn - pn, 0)) AS nw, sum(greatest(pn - cn, 0)) AS rm FROM j GROUP BY ALL)
SELECT dp.market, dp.snapshot_date,
       CAST(CASE WHEN dp.prev IS NULL THEN -1 ELSE coalesce(agg.nw, 0) END AS BIGINT) AS new_or_changed,
       CAST(CASE WHEN dp.prev IS NULL THEN -1 ELSE coalesce(agg.rm, 0) END AS BIGINT) AS removed
FROM dp LEFT JOIN agg ON dp.market = agg.market AND dp.snapshot_date = agg.snapshot_date
