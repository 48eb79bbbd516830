-- The days on which several devices used one address, once all orders have arrived.
-- uses: timed_orders
SELECT valid_ip AS ip, create_time::DATE AS order_date, count(DISTINCT device_id) AS device_cnt, count(*) AS order_cnt,
    count(refund_apply_time) AS refund_cnt, min(create_time) AS first_time, max(create_time) AS last_time
FROM timed_orders
WHERE valid_ip IS NOT NULL
GROUP BY ALL
HAVING device_cnt >= 3
