-- The screened profile of the current period.
-- uses: screened_profiles, device_order_metrics, device_booking_metrics, device_identity_metrics
SELECT *
FROM device_order_metrics JOIN device_booking_metrics USING (device_id) JOIN device_identity_metrics USING (device_id)
WHERE device_id IN (SELECT device_id FROM screened_profiles WHERE period_name = 'cur')
