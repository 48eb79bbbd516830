-- The devices that are risky in one business line or busy in several.
-- uses: line_profiles
SELECT device_id,
    list(biz_line ORDER BY biz_line) AS busy_lines,
    coalesce(list(biz_line ORDER BY biz_line) FILTER (
        refund_order_cnt >= 1 OR comp_total_amount > 0 OR min_refund_pay_interval_sec <= 3600
        OR distinct_user_id_cnt >= 2 OR distinct_pay_tool_cnt >= 3 OR distinct_traveler_cnt >= 5 OR scalper_cnt >= 1
        OR intercept_cnt >= 1 OR 10 * night_order_cnt::HUGEINT >= 3 * total_order_cnt::HUGEINT
    ), []) AS risky_lines
FROM line_profiles
WHERE total_order_cnt > CASE biz_line WHEN 'flight' THEN 5 WHEN 'travel' THEN 2 ELSE 3 END
GROUP BY device_id
HAVING len(risky_lines) > 0 OR count(*) >= 2
