-- Every account's trailing activity on each day on which it orders.
-- uses: all_orders
WITH dated AS (
    SELECT *, create_time::DATE AS day FROM all_orders WHERE create_time IS NOT NULL AND clean_user IS NOT NULL
)
SELECT clean_user AS user_id, order_date,
    count(*) FILTER (order_date - day < 7) AS order_cnt_7d,
    count(*) FILTER (order_date - day < 30) AS order_cnt_30d,
    count(*) AS order_cnt_90d,
    coalesce(sum(total_price) FILTER (order_date - day < 30 AND pay_ok = 1), 0)::DECIMAL(18, 2) AS pay_ok_amount_30d,
    avg(refunded::INT) FILTER (order_date - day < 30) AS refund_rate_30d,
    avg(cancelled::INT) FILTER (order_date - day < 30) AS cancel_rate_30d,
    count(DISTINCT valid_ip) FILTER (order_date - day < 30) AS distinct_ip_cnt_30d,
    (count(*) FILTER (order_date - day < 30 AND cancelled) >= 5 AND cancel_rate_30d >= 0.5)::INT AS is_cancel_abuser
FROM (SELECT DISTINCT clean_user, day AS order_date FROM dated) JOIN dated USING (clean_user)
WHERE order_date - day BETWEEN 0 AND 89
GROUP BY clean_user, order_date
