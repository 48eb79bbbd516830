-- Orders, money, refunds and devices per route gang and city pair.
-- uses: route_gang_members, timed_orders
SELECT route_gang, dep_city, arr_city, sum(n)::BIGINT AS order_cnt, count(*) AS device_cnt,
    sum(refunds)::BIGINT AS refund_cnt, coalesce(sum(spent), 0)::DECIMAL(18, 2) AS amount,
    list(device_id ORDER BY n DESC, device_id) AS devices
FROM (
    SELECT route_gang, dep_city, arr_city, device_id,
        count(*) AS n, count(refund_apply_time) AS refunds, sum(total_price) AS spent
    FROM timed_orders JOIN route_gang_members USING (device_id)
    WHERE dep_city IS NOT NULL AND arr_city IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
