-- The running sum within each policy type, from the largest claim down.
SELECT policy_type, row_number() OVER by_size AS row_num, claim_amount,
       sum(claim_amount) OVER by_size AS running_sum
FROM claims
WINDOW by_size AS (PARTITION BY policy_type ORDER BY claim_amount DESC NULLS LAST ROWS UNBOUNDED PRECEDING)
