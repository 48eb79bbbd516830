-- The totals of every community, ranked by compensation.
-- uses: device_communities, assessed_devices
SELECT community,
    row_number() OVER (ORDER BY coalesce(sum(flight_comp_total_amount), 0) DESC, community) AS comp_rank,
    count(*) AS device_cnt,
    sum(flight_total_order_cnt)::BIGINT AS flight_total_order_cnt,
    sum(flight_pay_ok_order_cnt)::BIGINT AS flight_pay_ok_order_cnt,
    sum(flight_ticket_success_order_cnt)::BIGINT AS flight_ticket_success_order_cnt,
    sum(flight_cancel_order_cnt)::BIGINT AS flight_cancel_order_cnt,
    sum(flight_refund_order_cnt)::BIGINT AS flight_refund_order_cnt,
    sum(flight_gq_order_cnt)::BIGINT AS flight_gq_order_cnt,
    sum(flight_scalper_cnt)::BIGINT AS flight_scalper_cnt,
    sum(flight_intercept_cnt)::BIGINT AS flight_intercept_cnt,
    sum(flight_new_cnt)::BIGINT AS flight_new_cnt,
    sum(flight_voucher_order_cnt)::BIGINT AS flight_voucher_order_cnt,
    sum(flight_night_order_cnt)::BIGINT AS flight_night_order_cnt,
    sum(flight_weekend_order_cnt)::BIGINT AS flight_weekend_order_cnt,
    sum(flight_distinct_user_id_cnt)::BIGINT AS flight_distinct_user_id_cnt,
    sum(flight_distinct_mobile_cnt)::BIGINT AS flight_distinct_mobile_cnt,
    sum(flight_uid_distinct_card_num_cnt)::BIGINT AS flight_uid_distinct_card_num_cnt,
    sum(flight_distinct_ip_cnt)::BIGINT AS flight_distinct_ip_cnt,
    coalesce(sum(flight_pay_ok_order_amount), 0)::DECIMAL(18, 2) AS flight_pay_ok_order_amount,
    coalesce(sum(flight_pr_total_pay), 0)::DECIMAL(18, 2) AS flight_pr_total_pay,
    coalesce(sum(flight_refund_amount), 0)::DECIMAL(18, 2) AS flight_refund_amount,
    coalesce(sum(flight_voucher_sum), 0)::DECIMAL(18, 2) AS flight_voucher_sum,
    coalesce(sum(flight_comp_total_amount), 0)::DECIMAL(18, 2) AS flight_comp_total_amount,
    sum(is_short_refund_strong)::BIGINT AS is_short_refund_strong,
    sum(is_short_refund_weak)::BIGINT AS is_short_refund_weak,
    sum(is_machine_refund)::BIGINT AS is_machine_refund,
    sum(is_night_heavy)::BIGINT AS is_night_heavy,
    sum(is_multi_account)::BIGINT AS is_multi_account,
    sum(is_multi_pay_tool)::BIGINT AS is_multi_pay_tool,
    sum(is_multi_passenger)::BIGINT AS is_multi_passenger,
    sum(rule_hit_cnt)::BIGINT AS rule_hit_cnt,
    coalesce(avg(refund_rate), 0) AS mean_refund_rate,
    coalesce(avg(comp_amount_rate), 0) AS mean_comp_amount_rate,
    coalesce(avg(flight_avg_refund_pay_interval_sec), 0) AS mean_refund_interval_sec
FROM device_communities JOIN assessed_devices USING (device_id)
GROUP BY community
