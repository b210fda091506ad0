-- The five largest claims of each policy type.
SELECT policy_type,
       row_number() OVER (PARTITION BY policy_type ORDER BY claim_amount DESC, policy_id NULLS LAST)::INTEGER
           AS row_num,
       policy_id, claim_amount
FROM claims
WHERE claim_amount IS NOT NULL
QUALIFY row_num <= 5
