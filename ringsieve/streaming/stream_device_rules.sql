-- Every device's order-based rules once all orders have arrived.
-- uses: device_orders
SELECT device_id, count(*) AS order_cnt, count(*) FILTER (refunded) AS refund_order_cnt,
    count(*) FILTER (hour(create_time) < 7) AS night_order_cnt, min(refund_interval) AS min_refund_sec,
    if(min_refund_sec <= 600, 1, 0) AS is_short_refund_strong,
    if(min_refund_sec BETWEEN 601 AND 3600, 1, 0) AS is_short_refund_weak,
    if(refund_order_cnt >= 3 AND refund_order_cnt > order_cnt / 2, 1, 0) AS is_machine_refund,
    if(night_order_cnt >= order_cnt / 2, 1, 0) AS is_night_heavy,
    if(count(DISTINCT user_id) >= 2, 1, 0) AS is_multi_account
FROM device_orders
GROUP BY device_id
