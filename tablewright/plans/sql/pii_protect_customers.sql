-- Masked customers with validity flags of the unmasked values.
WITH v AS (SELECT *, coalesce(regexp_full_match(email, '[^@]+@[^@]+\.[^@]+'), false) AS ve,
                  coalesce(length(ssn) = 9, false) AS vs, coalesce(length(phone) >= 10, false) AS vp,
                  address IS NOT NULL AS va FROM customer_master)
SELECT customer_id, customer_name,
       CASE WHEN email = '' THEN '' ELSE regexp_replace(email, '^[^@]*', '***') END AS email,
       sha256(ssn) AS ssn,
       CASE WHEN phone IS NOT NULL THEN 'XXXXXX' || right(phone, 4) END AS phone,
       CAST(NULL AS DATE) AS dob,
       sha256(address) AS address,
       billing_address, segment, country, age, gender, age_group, market, monthly_income, savings, tags, updated_at,
       ve AS is_valid_email, vs AS is_valid_ssn, vp AS is_valid_phone, true AS is_valid_dob, va AS is_valid_address,
       ve AND vs AND vp AND va AS all_valid
FROM v
