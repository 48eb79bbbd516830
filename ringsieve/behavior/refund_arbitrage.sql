-- Full and fast refunds per device.
-- uses: order_money
SELECT device_id,
    count(*) AS detail_total_orders,
    count(*) FILTER (in_full) AS arb_full_refund_cnt,
    arb_full_refund_cnt / count(*) AS arb_full_refund_ratio,
    count(*) FILTER (in_full AND pay_refund BETWEEN 0 AND 3600) AS arb_fast_full_cnt,
    arb_fast_full_cnt / count(*) AS arb_fast_full_ratio,
    count(refund_apply_time) AS arb_has_refund,
    greatest(arb_has_refund - 1, 0) AS arb_refund_then_reorder_cnt,
    coalesce(sum(compensation), 0)::DECIMAL(18, 2) AS arb_comp_amount_sum,
    median(pay_refund) FILTER (pay_refund >= 0) AS arb_pay_refund_median_sec,
    min(pay_refund) FILTER (pay_refund >= 0) AS arb_pay_refund_min_sec
FROM (SELECT *, total_price > 0 AND 100 * abs(refund) >= 95 * total_price::DECIMAL(38, 2) AS in_full FROM order_money)
WHERE has_device AND create_time IS NOT NULL
GROUP BY device_id
