-- The changes that meet a number of claims rows which does not suit their kind.
WITH changes AS (
    SELECT *, lag(change_type) OVER (PARTITION BY policy_id, reported_at ORDER BY change_id) AS previous
    FROM (SELECT DISTINCT change_id, change_type, policy_id, reported_at FROM claim_changes)
), met AS (
    SELECT *, CASE WHEN previous = 'delete' THEN 0 WHEN previous IS NOT NULL THEN 1
                   ELSE (SELECT count(*) FROM claims c
                         WHERE c.policy_id = h.policy_id AND c.reported_at = h.reported_at)
              END AS rows_met
    FROM changes h
)
SELECT change_id, change_type, policy_id, reported_at,
       CASE WHEN policy_id IS NULL OR reported_at IS NULL THEN 'null_key'
            WHEN change_type = 'insert' AND rows_met > 0 THEN 'already_exists'
            WHEN change_type <> 'insert' AND rows_met = 0 THEN 'no_such_claim'
            WHEN change_type <> 'insert' AND rows_met > 1 THEN 'several_claims' END AS conflict
FROM met
WHERE conflict IS NOT NULL
