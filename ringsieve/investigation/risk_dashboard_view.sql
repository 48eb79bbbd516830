-- Each profiled device's broken rules beside its recent activity.
-- uses: device_rule_flags, device_orders
WITH rules AS (
    SELECT device_id, rule_hit_cnt, coalesce(list(rule ORDER BY rule) FILTER (broken = 1), []) AS hit_rules
    FROM device_rule_flags UNPIVOT (broken FOR rule IN (COLUMNS('^is_')))
    GROUP BY ALL
), aged AS (
    SELECT *, DATE '2026-08-27' - dt AS age FROM device_orders WHERE age BETWEEN 1 AND 90
)
SELECT DATE '2026-08-27' AS snapshot_date, device_id, rule_hit_cnt, hit_rules,
    count(*) FILTER (age <= 7) AS order_cnt_7d,
    count(*) FILTER (age <= 30) AS order_cnt_30d,
    count(age) AS order_cnt_90d,
    coalesce(sum(total_price) FILTER (age <= 30 AND pay_ok = 1), 0)::DECIMAL(18, 2) AS pay_ok_amount_30d,
    avg(refunded::INT) FILTER (age <= 30) AS refund_rate_30d,
    avg(cancelled::INT) FILTER (age <= 30) AS cancel_rate_30d,
    count(DISTINCT valid_ip) FILTER (age <= 30) AS distinct_ip_cnt_30d,
    count(*) FILTER (age <= 30 AND hour(create_time) < 7) AS night_order_cnt_30d
FROM rules LEFT JOIN aged USING (device_id)
GROUP BY ALL
