-- Missing recoveries estimated by each type's least-squares slope through the origin.
WITH training AS (
    SELECT policy_type, claim_amount::DOUBLE AS x, recovery_amount::DOUBLE AS y
    FROM claims
    WHERE claim_amount > 0 AND recovery_amount BETWEEN 0 AND claim_amount
), slopes AS (
    SELECT policy_type, sum(x * y) / sum(x * x) AS slope FROM training GROUP BY policy_type
), missing AS (
    SELECT c.policy_id, c.policy_type, c.claim_amount,
           coalesce(s.slope, (SELECT sum(x * y) / sum(x * x) FROM training)) AS recovery_rate
    FROM claims c LEFT JOIN slopes s ON s.policy_type IS NOT DISTINCT FROM c.policy_type
    WHERE c.claim_amount > 0 AND c.recovery_amount IS NULL
)
SELECT *, recovery_rate * claim_amount AS estimated_recovery,
       claim_amount - estimated_recovery AS estimated_net_claim
FROM missing
