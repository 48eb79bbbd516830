-- The hard and soft training labels of every profiled device.
-- uses: assessed_devices
SELECT device_id,
    CASE
        WHEN (refund_rate >= 0.5 AND refund_cnt_fixed >= 5) OR (compensation >= 500 AND users >= 2) OR scalper = 1
            OR is_machine_refund = 1 OR (users >= 8 AND flight_total_order_cnt >= 20)
            OR flight_intercept_cnt >= 3 THEN 1
        WHEN users = 1 AND flight_distinct_pay_tool_cnt <= 2 AND flight_uid_distinct_card_num_cnt <= 2
            AND refund_cnt_fixed = 0 AND compensation = 0 AND scalper = 0 AND flight_intercept_cnt = 0 THEN 0
        ELSE -1
    END AS pseudo_label,
    (0.25 * is_short_refund_strong + 0.20 * (is_multi_passenger + is_multi_account + scalper)
        + 0.15 * is_multi_pay_tool)::DOUBLE AS soft_label,
    is_short_refund_strong + is_multi_passenger + is_multi_account + scalper + is_multi_pay_tool AS soft_rule_cnt,
    soft_label = 0 OR soft_label >= 0.6 AS trainable
FROM (
    SELECT *, flight_distinct_user_id_cnt AS users, coalesce(flight_comp_total_amount, 0) AS compensation,
        (flight_scalper_cnt > 0)::INT AS scalper
    FROM assessed_devices
)
