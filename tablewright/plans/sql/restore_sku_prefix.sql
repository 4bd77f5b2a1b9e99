-- T prefix restored where the master holds the prefixed sku; known if the result is a master sku.
WITH m AS (SELECT DISTINCT sku FROM product_master),
     l AS (SELECT order_id, line_no,
                  CASE WHEN sku IS NOT NULL AND NOT starts_with(sku, 'T') AND ('T' || sku) IN (SELECT sku FROM m)
                       THEN 'T' || sku ELSE sku END AS sku FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1))
SELECT order_id, line_no, sku, coalesce(sku IN (SELECT sku FROM m), false) AS known FROM l
