-- Claims more than three standard deviations from their type's average.
SELECT policy_id, policy_type, claim_amount, avg(claim_amount) OVER of_type AS avg_claim,
       stddev_samp(claim_amount) OVER of_type AS stddev_claim,
       (claim_amount::DOUBLE - avg_claim) / nullif(stddev_claim, 0) AS z_score
FROM claims
WINDOW of_type AS (PARTITION BY policy_type)
QUALIFY abs(z_score) > 3 AND min(claim_amount) OVER of_type < max(claim_amount) OVER of_type
