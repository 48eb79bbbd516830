-- The profiled devices with one core signal or any two signals.
-- uses: device_profile_export
SELECT device_id,
    len(list_filter([
        flight_comp_total_amount > 0, flight_min_refund_pay_interval_sec <= 3600, flight_distinct_user_id_cnt >= 2,
        flight_uid_distinct_card_num_cnt >= 5, flight_scalper_cnt >= 1
    ], lambda holds: holds))::INT AS core_signal_cnt,
    core_signal_cnt + len(list_filter([
        flight_intercept_cnt >= 2, flight_distinct_pay_tool_cnt >= 3,
        flight_night_order_cnt >= 0.3 * flight_total_order_cnt, flight_refund_order_cnt > 0.5 * flight_total_order_cnt,
        flight_cancel_order_cnt > 0.5 * flight_total_order_cnt AND flight_total_order_cnt >= 10
    ], lambda holds: holds))::INT AS signal_cnt
FROM device_profile_export
WHERE core_signal_cnt >= 1 OR signal_cnt >= 2
