-- Parts of addresses shaped first.last@org.tld; empty text when a pattern does not match.
SELECT customer_id,
       regexp_extract(email, '([A-Za-z0-9_]+)\.', 1) AS first_name,
       regexp_extract(email, '\.([A-Za-z0-9_]+)@', 1) AS last_name,
       regexp_extract(email, '([A-Za-z0-9_]+\.[A-Za-z0-9_]+)', 1) AS dotted_name,
       regexp_extract(email, '([A-Za-z0-9_]+)\.', 1) || ' ' || regexp_extract(email, '\.([A-Za-z0-9_]+)@', 1) AS full_name,
       regexp_extract(email, '@([A-Za-z0-9_]+)', 1) AS organisation,
       regexp_extract(email, '@(.+)$', 1) AS domain
FROM customer_master WHERE email IS NOT NULL
