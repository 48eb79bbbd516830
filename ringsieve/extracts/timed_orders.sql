-- The orders with a device and a creation time.
-- uses: device_orders
SELECT * FROM device_orders WHERE create_time IS NOT NULL
