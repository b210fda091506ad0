-- Each pending claim with its first decision within 30 days, once both tables have arrived.
WITH pending AS (
    SELECT DISTINCT policy_id, reported_at
    FROM claims
    WHERE claim_status = 'Pending' AND policy_id IS NOT NULL AND reported_at IS NOT NULL
)
SELECT p.policy_id, p.reported_at, c.change_id, c.claim_status AS decision, c.changed_at AS decided_at
FROM pending p
LEFT JOIN claim_changes c
       ON c.policy_id = p.policy_id AND c.reported_at = p.reported_at
      AND c.change_type <> 'delete' AND c.claim_status IN ('Approved', 'Rejected')
      AND c.changed_at BETWEEN c.reported_at AND c.reported_at + INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY p.policy_id, p.reported_at ORDER BY c.changed_at, c.change_id) = 1
