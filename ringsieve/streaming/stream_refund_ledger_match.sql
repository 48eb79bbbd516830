-- Every refund request with its ledger refunds once both tables have arrived.
-- uses: device_orders
SELECT order_no, device_id, refund_apply_time, count(d) AS ledger_row_cnt,
    sum(amt)::DECIMAL(18, 2) AS refund_amount, min(d) AS first_refund_date
FROM device_orders
LEFT JOIN payments ON orderid = user_order_no AND opertype = '退款'
    AND d >= refund_apply_time::DATE AND d <= refund_apply_time::DATE + 14
WHERE refund_apply_time IS NOT NULL
GROUP BY ALL
