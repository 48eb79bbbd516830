-- The 54 model features of every profiled device, filled and standardized.
-- uses: assessed_devices
WITH features AS (
    SELECT device_id,
        refund_rate, cancel_rate, gq_rate, ticket_success_rate, voucher_order_rate, scalper_rate, intercept_rate,
        user_per_order, pay_tool_per_order, ip_per_order, passenger_per_order, mobile_per_order, refund_amount_rate,
        comp_amount_rate, avg_order_amount, is_short_refund_strong, is_short_refund_weak, is_machine_refund,
        is_night_heavy, is_multi_account, is_multi_pay_tool, is_multi_passenger, flight_total_order_cnt,
        flight_pay_ok_order_cnt, flight_pay_ok_order_amount, flight_comp_total_amount, flight_distinct_user_id_cnt,
        flight_distinct_username_cnt, flight_distinct_mobile_cnt, flight_distinct_email_cnt,
        flight_distinct_pay_tool_cnt, flight_distinct_ip_cnt, flight_uid_distinct_card_num_cnt,
        flight_uid_distinct_passenger_mobile_cnt, flight_bottom_price_order_cnt, flight_combine_order_cnt,
        flight_night_order_cnt, flight_weekend_order_cnt, flight_distinct_dep_city_cnt,
        flight_distinct_arr_city_cnt, flight_add_price_sum, flight_pricedepth_sum, flight_voucher_sum,
        flight_express_price_sum, flight_service_fee_sum, flight_exp_cut_sum,
        flight_cardinality_refund_pay_time_diff, flight_min_refund_pay_interval_sec,
        flight_max_refund_pay_interval_sec, flight_avg_refund_pay_interval_sec, flight_avg_discount,
        flight_min_discount, flight_pre_day_avg, flight_flight_size_avg
    FROM assessed_devices
), filled AS (
    SELECT device_id, feature, cell IS NULL AS was_missing,
        coalesce(cell, CASE
            WHEN feature LIKE '%interval_sec' THEN 999999
            WHEN feature LIKE '%discount' OR feature LIKE '%avg' THEN median(cell) OVER (PARTITION BY feature)
        END, 0) AS filled_value
    FROM (SELECT device_id, COLUMNS(* EXCLUDE (device_id))::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (device_id))))
)
SELECT *,
    CASE WHEN min(filled_value) OVER everyone = max(filled_value) OVER everyone THEN 0
        ELSE (filled_value - avg(filled_value) OVER everyone) / stddev_pop(filled_value) OVER everyone
    END AS z_score
FROM filled
WINDOW everyone AS (PARTITION BY feature)
