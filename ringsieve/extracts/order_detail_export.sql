-- One row per order of either period, with its money, pay tool and passengers.
-- uses: order_money, keyed_tickets, payment_tools, settlement_entries
WITH periods (period_name, first_day, end_day) AS (
    VALUES ('cur', DATE '2026-05-29', DATE '9999-12-31'), ('prev', DATE '2026-02-28', DATE '2026-05-29')
), ledger AS (
    SELECT period_name, orderid AS user_order_no,
        coalesce(sum(amt) FILTER (opertype = '扣款'), 0) AS charged,
        coalesce(sum(amt) FILTER (opertype = '退款'), 0) AS paid_back
    FROM payments JOIN periods ON d >= first_day
    GROUP BY ALL
), tools AS (
    SELECT period_name, orderid AS user_order_no, min(tool) AS pay_tool_id
    FROM payment_tools JOIN periods ON dt >= first_day
    GROUP BY ALL
), settled AS (
    SELECT period_name, order_key, sum(refund) AS settled_back
    FROM settlement_entries JOIN periods ON dt >= first_day AND dt < end_day
    GROUP BY ALL
), passengers AS (
    SELECT period_name, order_key, max(o_ip_country) AS country, max(o_ip_province) AS province,
        coalesce(list_sort(list(DISTINCT p_card_num) FILTER (p_card_num IS NOT NULL)), []) AS card_nums,
        coalesce(list_sort(list(DISTINCT p_mobile) FILTER (p_mobile IS NOT NULL)), []) AS mobiles,
        coalesce(list_sort(list(DISTINCT s_flight_num) FILTER (s_flight_num IS NOT NULL)), []) AS flight_nums,
        coalesce(list_sort(list(DISTINCT s_dep_date) FILTER (s_dep_date IS NOT NULL)), []) AS dep_dates,
        coalesce(list_sort(list(DISTINCT s_dep_time) FILTER (s_dep_time IS NOT NULL)), []) AS dep_times,
        coalesce(list_sort(list(DISTINCT s_cabin) FILTER (s_cabin IS NOT NULL)), []) AS cabins,
        coalesce(list_sort(list(DISTINCT p_gender) FILTER (p_gender IS NOT NULL)), []) AS passenger_genders,
        coalesce(list_sort(list(DISTINCT p_birthday) FILTER (p_birthday IS NOT NULL)), []) AS passenger_birthdays
    FROM keyed_tickets
    GROUP BY ALL
)
SELECT order_no, period_name, device_id, order_key, user_order_no, user_id, create_time, pay_time, ticket_time,
    refund_apply_time, refund_complete_time, last_updated, status, pay_ok, is_ticket_success,
    total_price AS order_amount,
    coalesce(paid_back, settled_back)::DECIMAL(18, 2) AS refund_amount,
    coalesce(total_price, charged)::DECIMAL(18, 2) AS pay_amount,
    compensation::DECIMAL(18, 2) AS total_amount,
    ip, ip_city, country AS ip_country, province AS ip_province, dep_city, arr_city, pay_tool_id,
    card_nums, mobiles, flight_nums, dep_dates, dep_times, cabins, passenger_genders, passenger_birthdays
FROM order_money
LEFT JOIN ledger USING (period_name, user_order_no)
LEFT JOIN tools USING (period_name, user_order_no)
LEFT JOIN settled USING (period_name, order_key)
LEFT JOIN passengers USING (period_name, order_key)
WHERE has_device AND period_name IS NOT NULL
