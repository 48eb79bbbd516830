-- Every order in each combination of one of its flights and one of its cabins.
-- uses: timed_orders, keyed_tickets
SELECT DISTINCT order_no, device_id, refund_apply_time, flights.s_flight_num AS flight, cabins.s_cabin AS cabin
FROM timed_orders JOIN keyed_tickets flights USING (order_key) JOIN keyed_tickets cabins USING (order_key)
WHERE flight IS NOT NULL AND cabin IS NOT NULL
