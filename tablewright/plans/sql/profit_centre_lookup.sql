-- Site from cost centre or plant; profit centre of the highest counter per site.
WITH l AS (SELECT order_id, line_no, CASE WHEN cost_centre IS NOT NULL THEN substr(cost_centre, 1, 4) ELSE plant END AS site FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)),
     a AS (SELECT right(object_key, 4) AS site, value,
                  row_number() OVER (PARTITION BY right(object_key, 4) ORDER BY TRY_CAST(counter AS BIGINT) DESC NULLS LAST, value DESC) AS rn
           FROM attribute_lookup WHERE object_type = 'SITE' AND attribute = 'PROFIT_CENTRE' AND deleted IS NULL)
SELECT l.order_id, l.line_no, l.site, a.value AS profit_centre
FROM l LEFT JOIN a ON l.site = a.site AND a.rn = 1
