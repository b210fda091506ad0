-- The size of each join, found by running it.
SELECT 'inner_rates' AS join_name, count(*) AS row_count FROM claims JOIN policy_rates USING (policy_type)
UNION ALL
SELECT 'left_rates', count(*) FROM claims LEFT JOIN policy_rates USING (policy_type)
UNION ALL
SELECT 'rates_handlers', count(*)
FROM claims LEFT JOIN policy_rates USING (policy_type) LEFT JOIN claim_handlers USING (policy_type)
UNION ALL
SELECT 'self_match', count(*) FROM claims a JOIN claims b USING (policy_type, claim_amount)
UNION ALL
SELECT 'type_summary', count(*) FROM claims
