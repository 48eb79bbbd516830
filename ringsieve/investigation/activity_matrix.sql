-- Day by day, the orders of the 150 busiest devices of every community.
-- uses: device_communities, timed_orders
WITH busiest AS (
    SELECT community, device_id,
        row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, device_id)::INT AS device_rank
    FROM device_communities JOIN timed_orders USING (device_id)
    GROUP BY community, device_id
    QUALIFY device_rank <= 150
), usual AS (
    SELECT device_id, valid_ip AS main_ip
    FROM timed_orders WHERE valid_ip IS NOT NULL
    GROUP BY device_id, valid_ip
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, valid_ip) = 1
)
SELECT community, device_id, device_rank, create_time::DATE AS order_date, count(*) AS order_cnt,
    count(refund_apply_time) > 0 AS has_refund, main_ip
FROM busiest JOIN timed_orders USING (device_id) LEFT JOIN usual USING (device_id)
GROUP BY ALL
