-- Ranks, neighbours, total and average within each policy type, from the largest claim down.
SELECT policy_type, claim_amount,
       row_number() OVER by_size AS row_num, rank() OVER by_size AS rank, dense_rank() OVER by_size AS dense_rank,
       lag(claim_amount) OVER by_size AS previous_claim, lead(claim_amount) OVER by_size AS next_claim,
       sum(claim_amount) OVER of_type AS partition_total,
       avg(claim_amount) OVER of_type AS avg_claim,
       claim_amount::DOUBLE - avg(claim_amount) OVER of_type AS diff_from_avg
FROM claims
WINDOW of_type AS (PARTITION BY policy_type),
       by_size AS (PARTITION BY policy_type ORDER BY claim_amount DESC NULLS LAST)
