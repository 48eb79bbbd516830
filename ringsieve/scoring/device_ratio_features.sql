-- The corrected refund count and fifteen rates of every profiled device.
-- uses: device_profile_export
SELECT device_id,
    CASE WHEN flight_refund_order_cnt = 0 AND flight_min_refund_pay_interval_sec IS NOT NULL THEN 1
        ELSE flight_refund_order_cnt
    END AS refund_cnt_fixed,
    refund_cnt_fixed / flight_total_order_cnt AS refund_rate,
    flight_cancel_order_cnt / flight_total_order_cnt AS cancel_rate,
    flight_gq_order_cnt / flight_total_order_cnt AS gq_rate,
    flight_ticket_success_order_cnt / flight_total_order_cnt AS ticket_success_rate,
    flight_voucher_order_cnt / flight_total_order_cnt AS voucher_order_rate,
    flight_scalper_cnt / flight_total_order_cnt AS scalper_rate,
    flight_intercept_cnt / flight_total_order_cnt AS intercept_rate,
    flight_distinct_user_id_cnt / flight_total_order_cnt AS user_per_order,
    flight_distinct_pay_tool_cnt / flight_total_order_cnt AS pay_tool_per_order,
    flight_distinct_ip_cnt / flight_total_order_cnt AS ip_per_order,
    flight_uid_distinct_card_num_cnt / flight_total_order_cnt AS passenger_per_order,
    flight_uid_distinct_passenger_mobile_cnt / flight_total_order_cnt AS mobile_per_order,
    flight_refund_amount::DOUBLE / nullif(flight_pay_ok_order_amount, 0)::DOUBLE AS refund_amount_rate,
    flight_comp_total_amount::DOUBLE / nullif(flight_pay_ok_order_amount, 0)::DOUBLE AS comp_amount_rate,
    flight_pay_ok_order_amount::DOUBLE / nullif(flight_pay_ok_order_cnt, 0) AS avg_order_amount
FROM device_profile_export
