-- The unscreened profile of every device in each of the two periods.
-- uses: device_orders, keyed_tickets, payment_tools, paid_claims
WITH periods (period_name, first_day, end_day) AS (
    VALUES ('cur', DATE '2026-05-29', DATE '9999-12-31'), ('prev', DATE '2026-02-28', DATE '2026-05-29')
), ledger AS (
    SELECT period_name, orderid AS user_order_no,
        sum(CASE WHEN opertype = '扣款' THEN coalesce(amt, 0) ELSE 0 END) AS ledger_charge,
        sum(CASE WHEN opertype = '退款' THEN coalesce(amt, 0) ELSE 0 END) AS ledger_refund
    FROM payments JOIN periods ON d >= first_day AND d < end_day
    GROUP BY ALL
), claims AS (
    SELECT period_name, order_key,
        CASE WHEN count(DISTINCT total_amount) > 1 THEN sum(total_amount) ELSE min(total_amount) END AS compensation
    FROM paid_claims JOIN periods ON claim_time >= first_day AND claim_time < end_day
    GROUP BY ALL
), tools AS (
    SELECT period_name, device_id, count(DISTINCT tool) AS tool_cnt, list_sort(list(DISTINCT tool)) AS tool_list
    FROM device_orders
    JOIN ledger USING (period_name, user_order_no)
    JOIN periods USING (period_name)
    JOIN payment_tools t ON orderid = user_order_no AND t.dt >= first_day AND t.dt < end_day
    GROUP BY ALL
), passengers AS (
    SELECT period_name, device_id,
        count(*) AS flight_uid_card_num_cnt,
        count(DISTINCT p_card_num) AS flight_uid_distinct_card_num_cnt,
        count(*) AS flight_uid_passenger_mobile_cnt,
        count(DISTINCT p_mobile) + max((p_mobile IS NULL)::INT) AS flight_uid_distinct_passenger_mobile_cnt,
        CASE WHEN count(DISTINCT p_card_num) + max((p_card_num IS NULL)::INT) <= 100
            THEN coalesce(list_sort(list(DISTINCT p_card_num) FILTER (p_card_num IS NOT NULL)), [])
        END AS flight_uid_card_info,
        CASE WHEN count(DISTINCT p_mobile) + max((p_mobile IS NULL)::INT) <= 100
            THEN coalesce(list_sort(list(DISTINCT p_mobile) FILTER (p_mobile IS NOT NULL)), [])
        END AS flight_passenger_mobile_info
    FROM device_orders
    LEFT JOIN (
        SELECT DISTINCT period_name, order_key, p_passenger_name, p_card_num, p_mobile FROM keyed_tickets
    ) USING (period_name, order_key)
    GROUP BY ALL
), totals AS (
    SELECT period_name, device_id,
        count(*) AS flight_total_order_cnt,
        count(*) FILTER (pay_ok = 1) AS flight_pay_ok_order_cnt,
        count(*) FILTER (is_ticket_success = 1) AS flight_ticket_success_order_cnt,
        count(*) FILTER (cancelled) AS flight_cancel_order_cnt,
        count(*) FILTER (refunded) AS flight_refund_order_cnt,
        count(*) FILTER (status IN (40, 42)) AS flight_gq_order_cnt,
        coalesce(sum(total_price) FILTER (pay_ok = 1), 0)::DECIMAL(18, 2) AS flight_pay_ok_order_amount,
        max(total_price) AS flight_max_order_amount,
        sum(ledger_charge)::DECIMAL(18, 2) AS flight_pr_total_pay,
        coalesce(sum(ledger_refund), 0)::DECIMAL(18, 2) AS flight_refund_amount,
        sum(compensation)::DECIMAL(18, 2) AS flight_comp_total_amount,
        min(refund_interval) AS flight_min_refund_pay_interval_sec,
        max(refund_interval) AS flight_max_refund_pay_interval_sec,
        avg(refund_interval) AS flight_avg_refund_pay_interval_sec,
        count(DISTINCT refund_interval) + max((refund_interval IS NULL)::INT)
            AS flight_cardinality_refund_pay_time_diff,
        avg(m_discount) FILTER (NOT isnan(m_discount)) AS flight_avg_discount,
        min(m_discount) FILTER (NOT isnan(m_discount)) AS flight_min_discount,
        avg(pre_day) AS flight_pre_day_avg,
        avg(flight_size) AS flight_flight_size_avg,
        sum(add_price_amount)::DECIMAL(18, 2) AS flight_add_price_sum,
        sum(pricedepth_amount)::DECIMAL(18, 2) AS flight_pricedepth_sum,
        sum(voucher_amount)::DECIMAL(18, 2) AS flight_voucher_sum,
        sum(express_price)::DECIMAL(18, 2) AS flight_express_price_sum,
        sum(service_fee_amount)::DECIMAL(18, 2) AS flight_service_fee_sum,
        sum(exp_cut)::DECIMAL(18, 2) AS flight_exp_cut_sum,
        sum(adult_price)::DECIMAL(18, 2) AS flight_adult_price_sum,
        sum(adult_tax)::DECIMAL(18, 2) AS flight_adult_tax_sum,
        count(*) FILTER (total_price <= bottom_price) AS flight_bottom_price_order_cnt,
        count(*) FILTER (voucher_amount > 0) AS flight_voucher_order_cnt,
        count(*) FILTER (is_scalper = '是') AS flight_scalper_cnt,
        count(*) FILTER (is_gp = 1) AS flight_gp_cnt,
        count(*) FILTER (is_dxpd = 1) AS flight_dxpd_cnt,
        count(*) FILTER (is_new = 1) AS flight_new_cnt,
        count(*) FILTER (is_fenxiao = 1) AS flight_fenxiao_cnt,
        count(nullif(intercept_result, '')) AS flight_intercept_cnt,
        count(nullif(combine_order_type, '')) AS flight_combine_order_cnt,
        count(*) FILTER (create_time::TIME < TIME '07:00:00') AS flight_night_order_cnt,
        count(*) FILTER (isodow(create_time) >= 6) AS flight_weekend_order_cnt,
        count(DISTINCT dep_city) AS flight_distinct_dep_city_cnt,
        count(DISTINCT arr_city) AS flight_distinct_arr_city_cnt,
        count(DISTINCT user_id) AS flight_distinct_user_id_cnt,
        count(DISTINCT username) AS flight_distinct_username_cnt,
        count(DISTINCT contact_mob) AS flight_distinct_mobile_cnt,
        count(DISTINCT contact_email) AS flight_distinct_email_cnt,
        count(DISTINCT ip) AS flight_distinct_ip_cnt,
        CASE WHEN count(DISTINCT user_id) + max((user_id IS NULL)::INT) <= 100
            THEN coalesce(list_sort(list(DISTINCT user_id) FILTER (user_id IS NOT NULL)), [])
        END AS flight_distinct_user_id
    FROM device_orders
    LEFT JOIN ledger USING (period_name, user_order_no)
    LEFT JOIN claims USING (period_name, order_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (tool_cnt, tool_list),
    coalesce(tool_cnt, 0) AS flight_distinct_pay_tool_cnt,
    CASE WHEN coalesce(tool_cnt, 0) <= 100 THEN coalesce(tool_list, []) END AS flight_pay_tool_detail
FROM totals JOIN passengers USING (period_name, device_id) LEFT JOIN tools USING (period_name, device_id)
