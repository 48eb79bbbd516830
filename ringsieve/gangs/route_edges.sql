-- Devices and the routes they book often, without the trunk routes.
-- uses: device_orders
SELECT device_id, dep_city || '→' || arr_city AS route, count(*) AS order_cnt,
    count(*) OVER (PARTITION BY route) AS route_device_cnt
FROM device_orders
WHERE route IS NOT NULL
GROUP BY device_id, route
HAVING count(*) >= 5
QUALIFY route_device_cnt <= 30
