-- Totals and reused identities of the devices that order in several business lines.
-- uses: line_profiles
WITH active AS (
    SELECT * FROM line_profiles WHERE total_order_cnt > 0
), reused AS (
    SELECT device_id, kind
    FROM (
        SELECT device_id, biz_line, 'user' AS kind, unnest(user_ids) AS identity FROM active
        UNION ALL
        SELECT device_id, biz_line, 'tool', unnest(pay_tools) FROM active
    )
    GROUP BY device_id, kind, identity
    HAVING count(DISTINCT biz_line) >= 2
)
SELECT device_id,
    count(*)::INT AS bizline_cnt,
    sum(total_order_cnt)::BIGINT AS all_total_order_cnt,
    coalesce(sum(refund_order_cnt), 0)::BIGINT AS all_refund_order_cnt,
    coalesce(sum(pay_ok_order_amount), 0)::DECIMAL(18, 2) AS all_pay_ok_amount,
    coalesce(sum(comp_total_amount), 0)::DECIMAL(18, 2) AS all_comp_amount,
    all_refund_order_cnt / all_total_order_cnt AS all_refund_rate,
    count(*) FILTER (comp_total_amount > 0)::INT AS comp_line_cnt,
    (SELECT count(*) FROM reused r WHERE r.device_id = active.device_id AND kind = 'user') AS cross_user_id_overlap,
    (SELECT count(*) FROM reused r WHERE r.device_id = active.device_id AND kind = 'tool') AS cross_pay_tool_overlap
FROM active
GROUP BY device_id
HAVING count(*) >= 2
