-- The types and statuses that have another, standard spelling. Edits are counted in letters, not bytes.
WITH found AS (
    SELECT *, count(*) AS row_count, trim(found_value, ' ' || chr(9) || chr(160)) AS unpadded
    FROM (SELECT 'policy_type' AS column_name, policy_type AS found_value FROM claims
          UNION ALL SELECT 'claim_status', claim_status FROM claims)
    GROUP BY column_name, found_value
), repairs AS (
    SELECT column_name, found_value,
           coalesce(CASE WHEN column_name <> 'claim_status' THEN NULL
                         WHEN levenshtein(letters, 'approved') <= 1 THEN 'Approved'
                         WHEN levenshtein(letters, 'pending') <= 1 THEN 'Pending'
                         WHEN levenshtein(letters, 'rejected') <= 1 THEN 'Rejected' END,
                    first_value(unpadded) OVER spellings) AS standard_value,
           row_count
    FROM (SELECT *, regexp_replace(lower(unpadded), '[^ -~]', '?', 'g') AS letters FROM found)
    WINDOW spellings AS (PARTITION BY column_name, lower(unpadded) ORDER BY row_count DESC, found_value)
    QUALIFY standard_value <> found_value
)
SELECT * FROM repairs
