-- Changes whose booked net figure is off by more than the tolerance.
SELECT DISTINCT change_id, policy_id, claim_amount, recovery_amount, booked_net,
       claim_amount - recovery_amount AS net_claim, booked_net - net_claim AS difference
FROM claim_changes
WHERE abs(difference) > 0.0001
