-- Net claims over premiums per policy type, before and after its highest rate.
WITH totals AS (
    SELECT policy_type, count(*) AS claim_count, sum(claim_amount - recovery_amount) AS total_net_claim,
           sum(premium) AS total_premium
    FROM claims
    WHERE claim_amount IS NOT NULL AND recovery_amount IS NOT NULL AND premium > 0
    GROUP BY policy_type
), highest AS (
    SELECT policy_type, max(rate) AS rate_factor FROM policy_rates GROUP BY policy_type
)
SELECT totals.*, total_net_claim::DOUBLE / total_premium::DOUBLE AS loss_ratio, rate_factor,
       loss_ratio / nullif(rate_factor, 0)::DOUBLE AS rated_loss_ratio
FROM totals LEFT JOIN highest USING (policy_type)
