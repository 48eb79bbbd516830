-- The orders that name a device.
-- uses: all_orders
SELECT * FROM all_orders WHERE has_device
