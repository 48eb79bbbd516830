-- The profile rows of both periods that pass the loose screen.
-- uses: period_profiles
SELECT * FROM period_profiles
WHERE flight_total_order_cnt > 5 AND (
    flight_comp_total_amount > 0 OR flight_min_refund_pay_interval_sec <= 3600 OR flight_distinct_user_id_cnt >= 2
    OR flight_distinct_pay_tool_cnt >= 3 OR flight_uid_distinct_card_num_cnt >= 5 OR flight_scalper_cnt >= 1
    OR flight_intercept_cnt >= 1 OR flight_night_order_cnt >= 0.3 * flight_total_order_cnt
    OR flight_refund_order_cnt > 0.5 * flight_total_order_cnt OR flight_cancel_order_cnt > 0.5 * flight_total_order_cnt
)
