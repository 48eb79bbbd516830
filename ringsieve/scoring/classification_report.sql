-- Precision, recall and F1 of each risk rule against the pseudo-labels.
-- uses: device_rule_flags, device_training_labels
WITH predictions AS (
    SELECT predictor, said, pseudo_label AS truth
    FROM (FROM device_rule_flags UNPIVOT (said FOR predictor IN (COLUMNS('^is_'))))
    JOIN device_training_labels USING (device_id)
    WHERE pseudo_label >= 0
), classes AS (
    SELECT predictor, if(class = 1, 'risky', 'normal') AS row_name,
        count(*) FILTER (truth = class) AS support,
        coalesce(avg((said = truth)::INT) FILTER (said = class), 0) AS precision_score,
        coalesce(avg((said = truth)::INT) FILTER (truth = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        avg((said = truth)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM predictions)
    GROUP BY predictor, class
)
SELECT * FROM classes
UNION ALL
SELECT predictor, 'macro', sum(support)::BIGINT, avg(precision_score), avg(recall_score), avg(f1_score), min(accuracy)
FROM classes GROUP BY predictor
UNION ALL
SELECT predictor, 'weighted', sum(support)::BIGINT, sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), min(accuracy)
FROM classes GROUP BY predictor
