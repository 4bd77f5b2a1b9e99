-- One row per comma-separated item, untrimmed.
SELECT customer_id, CAST(generate_subscripts(string_split(tags, ','), 1) - 1 AS INTEGER) AS position,
       unnest(string_split(tags, ',')) AS tag
FROM customer_master WHERE tags IS NOT NULL
