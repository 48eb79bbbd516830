-- Orders, money and refund timing per device in the current period.
-- uses: period_profiles
SELECT device_id,
    flight_total_order_cnt, flight_pay_ok_order_cnt, flight_ticket_success_order_cnt, flight_cancel_order_cnt,
    flight_refund_order_cnt, flight_gq_order_cnt, flight_pay_ok_order_amount, flight_max_order_amount,
    flight_pr_total_pay, flight_refund_amount, flight_comp_total_amount, flight_min_refund_pay_interval_sec,
    flight_max_refund_pay_interval_sec, flight_avg_refund_pay_interval_sec, flight_cardinality_refund_pay_time_diff
FROM period_profiles
WHERE period_name = 'cur'
