-- The statuses outside the allowed list, with their counts.
SELECT claim_status, count(*) AS row_count
FROM claims
WHERE claim_status NOT IN ('Approved', 'Pending', 'Rejected', 'Closed')
GROUP BY claim_status
