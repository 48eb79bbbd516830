-- Each feature's strongest correlation with an input of the soft label.
-- uses: assessed_devices, sequence_features
WITH base AS (
    SELECT device_id, flight_refund_order_cnt / flight_total_order_cnt AS refund_rate,
        comp_amount_rate, flight_total_order_cnt, flight_pay_ok_order_cnt, flight_pay_ok_order_amount,
        flight_distinct_username_cnt, flight_distinct_mobile_cnt, flight_distinct_email_cnt, flight_distinct_ip_cnt,
        flight_uid_distinct_passenger_mobile_cnt, flight_avg_discount, flight_min_discount, flight_night_order_cnt,
        flight_weekend_order_cnt, flight_max_order_amount, flight_intercept_cnt, flight_refund_order_cnt,
        flight_cancel_order_cnt, flight_comp_total_amount, flight_refund_amount, flight_distinct_user_id_cnt,
        flight_distinct_pay_tool_cnt, flight_uid_distinct_card_num_cnt, flight_scalper_cnt
    FROM assessed_devices
), cells AS (
    SELECT device_id, feature, 'base' AS feature_group, x
    FROM (SELECT device_id, COLUMNS(* EXCLUDE (device_id))::DOUBLE FROM base)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (device_id))))
    UNION ALL
    SELECT device_id, feature, 'sequence', coalesce(x, 0)
    FROM (SELECT device_id, COLUMNS(* EXCLUDE (device_id))::DOUBLE FROM sequence_features)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (device_id))))
), label_inputs AS (
    SELECT device_id, label_input, y
    FROM assessed_devices UNPIVOT INCLUDE NULLS (y FOR label_input IN (
        flight_distinct_user_id_cnt, flight_distinct_pay_tool_cnt, flight_uid_distinct_card_num_cnt, flight_scalper_cnt,
        flight_min_refund_pay_interval_sec
    ))
), correlations AS (
    SELECT feature, abs(corr(x, y)) AS strength
    FROM cells JOIN label_inputs USING (device_id)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY feature, label_input
    HAVING count(*) > 100 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT feature, feature_group, max(strength) AS max_abs_corr,
    feature IN (SELECT label_input FROM label_inputs) OR coalesce(max(strength) > 0.7, false) AS is_leaky
FROM (SELECT DISTINCT feature, feature_group FROM cells) LEFT JOIN correlations USING (feature)
GROUP BY feature, feature_group
