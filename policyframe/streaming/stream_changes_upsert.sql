-- The current claims once all changes have arrived.
SELECT DISTINCT * EXCLUDE (change_type, changed_at, booked_net), claim_amount - recovery_amount AS net_claim
FROM claim_changes
WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL
QUALIFY change_id = max(change_id) OVER (PARTITION BY policy_id, reported_at) AND change_type <> 'delete'
