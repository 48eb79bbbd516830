-- One row per business line and device, the unscreened flight profile included.
-- uses: export_ingest, period_profiles
SELECT * EXCLUDE (snapshot_date, last_order_time) FROM export_ingest WHERE biz_line IN ('hotel', 'ticket', 'travel')
UNION ALL
SELECT 'flight', device_id, flight_total_order_cnt, flight_refund_order_cnt, flight_night_order_cnt, flight_scalper_cnt,
    flight_intercept_cnt, flight_distinct_user_id_cnt, flight_distinct_pay_tool_cnt, flight_uid_distinct_card_num_cnt,
    flight_min_refund_pay_interval_sec, flight_pay_ok_order_amount, flight_refund_amount, flight_comp_total_amount,
    list_filter(
        list_transform(flight_distinct_user_id,
            lambda text: regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')),
        lambda text: lower(text) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na')
    ),
    list_filter(
        list_transform(flight_pay_tool_detail,
            lambda text: regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')),
        lambda text: lower(text) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na')
    )
FROM period_profiles
WHERE period_name = 'cur'
