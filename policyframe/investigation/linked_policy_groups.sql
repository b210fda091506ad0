-- Policies connected through shared customers: the least id is handed on until nothing changes.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT policy_id,
           translate(regexp_replace(trim(customer_name, ' '), ' +', ' ', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS customer
    FROM claims
    WHERE policy_id IS NOT NULL AND customer NOT IN ('', 'unknown')
), labels (policy_id, group_id) USING KEY (policy_id) AS (
    SELECT DISTINCT policy_id, policy_id FROM claims WHERE policy_id IS NOT NULL
    UNION ALL
    SELECT other.policy_id, min(offer.group_id)
    FROM (SELECT customer, min(group_id) AS group_id FROM labels JOIN holdings USING (policy_id) GROUP BY 1) offer
    JOIN holdings other USING (customer)
    JOIN recurring.labels known ON known.policy_id = other.policy_id
    WHERE offer.group_id < known.group_id
    GROUP BY other.policy_id
)
SELECT policy_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM labels
