-- Versions from the change feed, one change after the other: a change opens a version if it is later
-- than the open one and differs from it.
WITH RECURSIVE u AS (SELECT DISTINCT change_id, customer_id, customer_name, city, country, change_time FROM profile_changes),
     c AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_time, change_id) AS n FROM u),
     r AS (SELECT customer_id, n, customer_name, city, country, change_time, true AS opened FROM c WHERE n = 1
           UNION ALL
           SELECT customer_id, n, CASE WHEN o THEN nn ELSE on_ END, CASE WHEN o THEN nc ELSE oc END,
                  CASE WHEN o THEN ny ELSE oy END, CASE WHEN o THEN nt ELSE ot END, o
           FROM (SELECT c.customer_id, c.n, c.customer_name AS nn, c.city AS nc, c.country AS ny, c.change_time AS nt,
                        r.customer_name AS on_, r.city AS oc, r.country AS oy, r.change_time AS ot,
                        c.change_time > r.change_time AND (c.customer_name IS DISTINCT FROM r.customer_name
                          OR c.city IS DISTINCT FROM r.city OR c.country IS DISTINCT FROM r.country) AS o
                 FROM r JOIN c ON c.customer_id = r.customer_id AND c.n = r.n + 1))
SELECT customer_id, customer_name, city, country,
       CASE WHEN lead(change_time) OVER w IS NULL THEN 'Y' ELSE 'N' END AS active_flag,
       change_time AS effective_start, lead(change_time) OVER w AS effective_end
FROM r WHERE opened WINDOW w AS (PARTITION BY customer_id ORDER BY change_time)
