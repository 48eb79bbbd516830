-- Accounts, pay tools and passengers per device in the current period.
-- uses: period_profiles
SELECT device_id,
    flight_distinct_user_id_cnt, flight_distinct_username_cnt, flight_distinct_mobile_cnt,
    flight_distinct_email_cnt, flight_distinct_pay_tool_cnt, flight_distinct_ip_cnt, flight_uid_card_num_cnt,
    flight_uid_distinct_card_num_cnt, flight_uid_passenger_mobile_cnt, flight_uid_distinct_passenger_mobile_cnt,
    flight_distinct_user_id, flight_pay_tool_detail, flight_uid_card_info, flight_passenger_mobile_info
FROM period_profiles
WHERE period_name = 'cur'
