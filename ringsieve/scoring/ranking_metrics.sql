-- ROC AUC and average precision of four simple scores, from their definitions.
-- uses: assessed_devices, device_training_labels
WITH cases AS (
    SELECT device_id, score_name, coalesce(score, 0) AS score, pseudo_label
    FROM (
        SELECT device_id, pseudo_label, rule_hit_cnt::DOUBLE AS rule_hit_cnt, soft_label, refund_rate, comp_amount_rate
        FROM assessed_devices JOIN device_training_labels USING (device_id)
        WHERE pseudo_label >= 0
    ) UNPIVOT INCLUDE NULLS (score FOR score_name IN (rule_hit_cnt, soft_label, refund_rate, comp_amount_rate))
), positives AS (
    SELECT score_name, own.device_id,
        avg((sign(own.score - other.score) + 1) / 2) FILTER (other.pseudo_label = 0) AS beaten_share,
        avg(other.pseudo_label) FILTER (other.score >= own.score) AS precision_here
    FROM cases own JOIN cases other USING (score_name)
    WHERE own.pseudo_label = 1
    GROUP BY ALL
)
SELECT score_name,
    count(*) FILTER (pseudo_label = 1) AS positive_cnt,
    count(*) FILTER (pseudo_label = 0) AS negative_cnt,
    avg(beaten_share) AS roc_auc,
    CASE WHEN negative_cnt > 0 THEN avg(precision_here) END AS average_precision
FROM cases LEFT JOIN positives USING (score_name, device_id)
GROUP BY score_name
