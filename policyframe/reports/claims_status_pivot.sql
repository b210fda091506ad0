-- Claimed amounts per policy type, one column per status.
SELECT policy_type,
       coalesce(sum(claim_amount) FILTER (claim_status = 'Approved'), 0) AS approved,
       coalesce(sum(claim_amount) FILTER (claim_status = 'Pending'), 0) AS pending,
       coalesce(sum(claim_amount) FILTER (claim_status = 'Rejected'), 0) AS rejected,
       coalesce(sum(claim_amount) FILTER (claim_status NOT IN ('Approved', 'Pending', 'Rejected')), 0)
           AS other_status,
       coalesce(sum(claim_amount) FILTER (claim_status IS NULL), 0) AS no_status
FROM claims
GROUP BY policy_type
