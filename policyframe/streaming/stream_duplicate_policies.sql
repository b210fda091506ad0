-- The policy ids seen more than once when all claims have arrived.
SELECT policy_id, count(*) AS row_count, min(reported_at) AS first_reported_at,
       max(reported_at) AS last_reported_at
FROM claims
WHERE policy_id IS NOT NULL
GROUP BY policy_id
HAVING count(*) > 1
