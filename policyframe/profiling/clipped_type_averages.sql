-- Each type's amounts after five passes of removing those over three deviations from the mean.
WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, policy_type, claim_amount FROM claims WHERE claim_amount IS NOT NULL
    UNION ALL
    SELECT pass + 1, policy_type, claim_amount
    FROM remaining
    WHERE pass < 5
    WINDOW of_type AS (PARTITION BY policy_type)
    QUALIFY min(claim_amount) OVER of_type = max(claim_amount) OVER of_type
         OR abs(claim_amount - avg(claim_amount) OVER of_type) <= 3 * stddev_samp(claim_amount) OVER of_type
)
SELECT policy_type, count(*) FILTER (pass = 0) AS value_count, count(*) FILTER (pass = 5) AS kept_count,
       min(claim_amount) FILTER (pass = 5) AS min_kept, max(claim_amount) FILTER (pass = 5) AS max_kept,
       avg(claim_amount) FILTER (pass = 5) AS avg_claim,
       stddev_samp(claim_amount) FILTER (pass = 5) AS stddev_claim
FROM remaining
GROUP BY policy_type
