-- The flight and cabin combinations that several devices book and mostly refund.
-- uses: flight_cabin_bookings
SELECT flight, cabin, count(DISTINCT device_id) AS device_cnt, count(*) AS order_cnt,
    count(refund_apply_time) AS refund_order_cnt, refund_order_cnt / order_cnt AS refund_rate
FROM flight_cabin_bookings
GROUP BY flight, cabin
HAVING device_cnt >= 3 AND refund_rate >= 0.5
