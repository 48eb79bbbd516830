-- How quickly each device pays, gets tickets and asks for refunds.
-- uses: device_orders
SELECT device_id,
    median(create_pay) AS detail_create_pay_median_sec,
    min(create_pay) AS detail_create_pay_min_sec,
    median(pay_ticket) AS detail_pay_ticket_median_sec,
    count(*) FILTER (pay_refund >= 0) AS detail_pay_refund_cnt,
    median(pay_refund) FILTER (pay_refund >= 0) AS detail_pay_refund_median_sec,
    min(pay_refund) FILTER (pay_refund >= 0) AS detail_pay_refund_min_sec,
    count(*) FILTER (pay_refund BETWEEN 0 AND 600) AS detail_fast_refund_cnt,
    detail_fast_refund_cnt / nullif(detail_pay_refund_cnt, 0) AS detail_fast_refund_ratio
FROM device_orders
GROUP BY device_id
