-- The risk rules that each profiled device breaks.
-- uses: device_profile_export
SELECT device_id,
    if(flight_min_refund_pay_interval_sec <= 600, 1, 0) AS is_short_refund_strong,
    if(flight_min_refund_pay_interval_sec BETWEEN 601 AND 3600, 1, 0) AS is_short_refund_weak,
    if(flight_refund_order_cnt >= 3 AND flight_refund_order_cnt > flight_total_order_cnt / 2, 1, 0)
        AS is_machine_refund,
    if(flight_night_order_cnt >= flight_total_order_cnt / 2, 1, 0) AS is_night_heavy,
    if(flight_distinct_user_id_cnt >= 2, 1, 0) AS is_multi_account,
    if(flight_distinct_pay_tool_cnt >= 3, 1, 0) AS is_multi_pay_tool,
    if(flight_uid_distinct_card_num_cnt >= 5, 1, 0) AS is_multi_passenger,
    is_short_refund_strong + is_short_refund_weak + is_machine_refund + is_night_heavy + is_multi_account
        + is_multi_pay_tool + is_multi_passenger AS rule_hit_cnt
FROM device_profile_export
