WITH hits AS (
    SELECT
        rule_id,
        fraud_label,
        NOT EXISTS (
            SELECT 1 FROM rule_matches other
            WHERE other.enabled AND other.transaction_id = m.transaction_id
                AND other.rule_id <> m.rule_id
        ) AS alone
    FROM rule_matches m LEFT JOIN latest_verdicts USING (transaction_id)
)
SELECT
    rule_id,
    count(alone) AS hit_count,
    count(*) FILTER (fraud_label = 1) AS fraud_hits,
    count(*) FILTER (fraud_label = 0) AS normal_hits,
    count(*) FILTER (fraud_label = 1 AND alone) AS unique_fraud_hits,
    fraud_hits / nullif(fraud_hits + normal_hits, 0) AS "precision",
    fraud_hits / (
        SELECT nullif(sum(fraud_label), 0)
        FROM gold_fact JOIN latest_verdicts USING (transaction_id)
    ) AS recall
FROM fraud_rules LEFT JOIN hits USING (rule_id)
GROUP BY rule_id
