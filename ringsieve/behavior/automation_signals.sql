-- Instant payments, uniform delays and clock-aligned actions per device.
-- uses: timed_orders
SELECT device_id,
    count(*) FILTER (delay <= 3) AS auto_pay_le3sec_cnt,
    avg((delay <= 3)::INT) AS auto_pay_le3sec_ratio,
    CASE WHEN count(delay) >= 3 THEN stddev_samp(delay) / nullif(avg(delay), 0) END AS auto_create_pay_cv,
    sum((second(pay_time) IN (0, 30))::INT) / count(*) AS auto_pay_aligned_ratio,
    sum((second(refund_apply_time) = 0)::INT) / count(*) AS auto_refund_sec0_ratio
FROM (SELECT *, CASE WHEN create_pay >= 0 THEN create_pay END AS delay FROM timed_orders)
GROUP BY device_id
