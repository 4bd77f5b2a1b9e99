-- Valid and invalid counts per protected customer column.
WITH v AS (SELECT coalesce(regexp_full_match(email, '[^@]+@[^@]+\.[^@]+'), false) AS email,
                  coalesce(length(ssn) = 9, false) AS ssn, coalesce(length(phone) >= 10, false) AS phone,
                  true AS dob, address IS NOT NULL AS address FROM customer_master)
SELECT 'customer_master' AS table_name, c.column_name, c.action,
       CASE c.column_name WHEN 'email' THEN count(*) FILTER (WHERE email) WHEN 'ssn' THEN count(*) FILTER (WHERE ssn)
            WHEN 'phone' THEN count(*) FILTER (WHERE phone) WHEN 'dob' THEN count(*) FILTER (WHERE dob)
            ELSE count(*) FILTER (WHERE address) END AS valid_count,
       CASE c.column_name WHEN 'email' THEN count(*) FILTER (WHERE NOT email) WHEN 'ssn' THEN count(*) FILTER (WHERE NOT ssn)
            WHEN 'phone' THEN count(*) FILTER (WHERE NOT phone) WHEN 'dob' THEN count(*) FILTER (WHERE NOT dob)
            ELSE count(*) FILTER (WHERE NOT address) END AS invalid_count
FROM v, (VALUES ('email', 'mask_domain'), ('ssn', 'hash'), ('phone', 'mask_last4'), ('dob', 'redact'),
                ('address', 'tokenize_deterministic')) c(column_name, action)
GROUP BY c.column_name, c.action
