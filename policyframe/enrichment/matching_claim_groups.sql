-- The claims joined with themselves on type and amount, counted per key.
WITH numbered AS (SELECT policy_type, claim_amount, row_number() OVER () AS claim_no FROM claims)
SELECT policy_type, claim_amount, count(DISTINCT a.claim_no) AS claim_count, count(*) AS pair_count
FROM numbered a JOIN numbered b USING (policy_type, claim_amount)
GROUP BY policy_type, claim_amount
