-- Shared and one-sided space-separated tokens of address and billing address.
WITH t AS (SELECT customer_id,
                  list_distinct(list_filter(string_split(address, ' '), lambda x: x <> '')) AS a,
                  list_distinct(list_filter(string_split(billing_address, ' '), lambda x: x <> '')) AS b
           FROM customer_master WHERE address IS NOT NULL AND billing_address IS NOT NULL)
SELECT customer_id, CAST(len(list_intersect(a, b)) AS INTEGER) AS shared_tokens,
       list_sort(list_concat(list_filter(a, lambda x: NOT list_contains(b, x)), list_filter(b, lambda x: NOT list_contains(a, x)))) AS only_in_one
FROM t
