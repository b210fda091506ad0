-- Claims with rates, handlers and the status rows of their own type.
SELECT c.*, c.claim_amount - c.recovery_amount AS net_claim, r.rate AS rate_factor, h.handler_name,
       s.claim_amount AS amount, s.status_desc AS status_description
FROM claims c
LEFT JOIN policy_rates r ON r.policy_type = c.policy_type
LEFT JOIN claim_handlers h ON h.policy_type = c.policy_type
LEFT JOIN claim_statuses s ON s.status = c.claim_status AND s.policy_type = c.policy_type
