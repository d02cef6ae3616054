-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH features AS (
    SELECT unnest(['amount', 'txn_count', 'avg_txn_amount', 'stddev_txn_amount', 'is_high_value'])
        AS feature
), ranked AS (
    SELECT
        feature,
        fraud_label,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM model_features
    UNPIVOT (
        score FOR feature IN (amount, txn_count, avg_txn_amount, stddev_txn_amount, is_high_value)
    )
    WINDOW by_score AS (PARTITION BY feature ORDER BY score)
)
SELECT
    feature,
    count(*) FILTER (fraud_label = 1) AS fraud_rows,
    count(*) FILTER (fraud_label = 0) AS normal_rows,
    (sum(mean_rank * fraud_label) - fraud_rows * (fraud_rows + 1) / 2)
        / nullif(fraud_rows * normal_rows, 0) AS auc
FROM features LEFT JOIN ranked USING (feature)
GROUP BY feature
