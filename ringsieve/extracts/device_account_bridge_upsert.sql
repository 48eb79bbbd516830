-- The bridge of devices and accounts, built from all orders at once.
-- uses: device_orders
SELECT device_id, clean_user AS user_id, count(*) AS order_cnt,
    min(create_time) AS first_seen_time, max(create_time) AS last_seen_time, max(dt) AS last_load_date
FROM device_orders
WHERE clean_user IS NOT NULL
GROUP BY ALL
