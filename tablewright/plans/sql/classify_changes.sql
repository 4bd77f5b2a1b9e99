-- Labels of every key seen so far in each snapshot after a market's first.
WITH r AS (SELECT * FROM dim_snapshots WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY market, snapshot_date, customer_id ORDER BY extracted_at DESC) = 1),
     d AS (SELECT DISTINCT market, snapshot_date FROM r),
     dp AS (SELECT market, snapshot_date, lag(snapshot_date) OVER (PARTITION BY market ORDER BY snapshot_date) AS prev,
                   min(snapshot_date) OVER (PARTITION BY market) AS first_date FROM d),
     k AS (SELECT market, customer_id, min(snapshot_date) AS first_seen FROM r GROUP BY ALL),
     g AS (SELECT dp.market, dp.snapshot_date, dp.prev, k.customer_id, k.first_seen, dp.first_date
           FROM dp JOIN k ON dp.market = k.market AND dp.snapshot_date >= k.first_seen)
SELECT g.market, g.snapshot_date, g.customer_id,
       CASE WHEN g.snapshot_date = g.first_seen THEN 'INSERT'
            WHEN p.customer_id IS NOT NULL AND c.customer_id IS NOT NULL
                 AND c.customer_name IS NOT DISTINCT FROM p.customer_name AND c.city IS NOT DISTINCT FROM p.city
                 AND c.country IS NOT DISTINCT FROM p.country AND c.tier IS NOT DISTINCT FROM p.tier THEN 'NO ACTION'
            WHEN p.customer_id IS NOT NULL AND c.customer_id IS NOT NULL THEN 'UPSERT'
            WHEN p.customer_id IS NOT NULL THEN 'DELETE'
            WHEN c.customer_id IS NOT NULL THEN 'UPSERT'
            ELSE 'NO ACTION' END AS action
FROM g
LEFT JOIN r c ON c.market = g.market AND c.snapshot_date = g.snapshot_date AND c.customer_id = g.customer_id
LEFT JOIN r p ON p.market = g.market AND p.snapshot_date = g.prev AND p.customer_id = g.customer_id
WHERE g.snapshot_date > g.first_date
