-- The number of other devices that share an address with each device.
-- uses: device_orders
WITH uses AS (SELECT DISTINCT device_id, valid_ip FROM device_orders)
SELECT own.device_id, count(DISTINCT other.device_id) AS detail_ip_neighbor_cnt
FROM uses own LEFT JOIN uses other ON own.valid_ip = other.valid_ip AND own.device_id <> other.device_id
GROUP BY own.device_id
