WITH judged AS (
    SELECT
        multiple,
        fraud_label,
        coalesce(numerator > multiple * multiple * denominator, false) AS flagged
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS multiple)
    LEFT JOIN model_features ON true
    LEFT JOIN amount_deviations USING (transaction_id)
)
SELECT
    multiple,
    count(*) FILTER (flagged AND fraud_label = 1) AS true_positives,
    count(*) FILTER (flagged AND fraud_label = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND fraud_label = 1) AS false_negatives,
    count(*) FILTER (NOT flagged AND fraud_label = 0) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM judged
GROUP BY multiple
