-- The population stability index of every model feature and of the rule score between the two periods.
-- uses: screened_profiles
WITH features AS (
    SELECT period_name,
        greatest(flight_refund_order_cnt, (flight_min_refund_pay_interval_sec IS NOT NULL)::INT)
            / flight_total_order_cnt AS refund_rate,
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
        flight_pay_ok_order_amount::DOUBLE / nullif(flight_pay_ok_order_cnt, 0) AS avg_order_amount,
        if(flight_min_refund_pay_interval_sec <= 600, 1, 0) AS is_short_refund_strong,
        if(flight_min_refund_pay_interval_sec BETWEEN 601 AND 3600, 1, 0) AS is_short_refund_weak,
        if(flight_refund_order_cnt >= 3 AND flight_refund_order_cnt > flight_total_order_cnt / 2, 1, 0)
            AS is_machine_refund,
        if(flight_night_order_cnt >= flight_total_order_cnt / 2, 1, 0) AS is_night_heavy,
        if(flight_distinct_user_id_cnt >= 2, 1, 0) AS is_multi_account,
        if(flight_distinct_pay_tool_cnt >= 3, 1, 0) AS is_multi_pay_tool,
        if(flight_uid_distinct_card_num_cnt >= 5, 1, 0) AS is_multi_passenger,
        is_short_refund_strong + is_short_refund_weak + is_machine_refund + is_night_heavy + is_multi_account
            + is_multi_pay_tool + is_multi_passenger AS rule_hit_cnt,
        COLUMNS('^flight_(total|pay_ok|bottom_price|combine|night|weekend)_order_cnt$'),
        COLUMNS('^flight_(uid_)?distinct_.*_cnt$'),
        COLUMNS('^flight_(add_price|pricedepth|voucher|express_price|service_fee|exp_cut)_sum$'),
        COLUMNS('^flight_.*(_refund_pay_interval_sec|_refund_pay_time_diff|_discount|_avg)$'),
        flight_pay_ok_order_amount, flight_comp_total_amount
    FROM screened_profiles
), cells AS (
    SELECT period_name, feature, round(value, 9) AS value
    FROM (SELECT period_name, COLUMNS(* EXCLUDE period_name)::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE period_name)))
), binning AS (
    SELECT feature, coalesce(list_distinct([ordered[ceil(k * len(ordered) / 10)::INT] FOR k IN range(1, 10)]), []) AS cuts,
        prev_cnt, cur_cnt
    FROM (
        SELECT feature, list(value ORDER BY value) FILTER (period_name = 'prev' AND value IS NOT NULL) AS ordered,
            count(*) FILTER (period_name = 'prev') AS prev_cnt, count(*) FILTER (period_name = 'cur') AS cur_cnt
        FROM cells GROUP BY feature
    )
), bins AS (
    SELECT feature, prev_cnt, cur_cnt, len(cuts)::INT + 2 AS bin_cnt,
        if(value IS NULL, -1, len([cut FOR cut IN cuts IF cut < value])) AS bin,
        greatest(count(*) FILTER (period_name = 'prev') / prev_cnt, 0.0001) AS p,
        greatest(count(*) FILTER (period_name = 'cur') / cur_cnt, 0.0001) AS q
    FROM cells JOIN binning USING (feature)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT feature, prev_cnt, cur_cnt, bin_cnt,
    CASE WHEN least(prev_cnt, cur_cnt) > 0 THEN sum((q - p) * ln(q / p)) END AS psi,
    coalesce(psi > 0.2, false) AS is_drifted
FROM bins
GROUP BY 1, 2, 3, 4
