-- The policy ids on more than one row.
SELECT policy_id, count(*) AS row_count
FROM claims
GROUP BY policy_id
HAVING count(*) > 1
