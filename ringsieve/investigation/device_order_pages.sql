-- The requested page of each requested device's order history.
-- uses: order_detail_export
WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY period_name, device_id ORDER BY create_time, order_no) AS order_rank,
        count(*) OVER (PARTITION BY period_name, device_id) AS total_orders
    FROM order_detail_export
    WHERE create_time IS NOT NULL
)
SELECT request_id, order_rank, total_orders, device_id, order_no, create_time, pay_time, refund_apply_time, status,
    order_amount, refund_amount, total_amount, ip, dep_city, arr_city, user_id, pay_tool_id,
    card_nums[:5] AS card_nums, mobiles[:5] AS mobiles
FROM lookup_requests r
JOIN history h ON device_id = value_a AND h.period_name = if(r.period_name = 'prev', 'prev', 'cur')
WHERE request_kind = 'device' AND ceil(order_rank / 50) = greatest(coalesce(page_no, 1), 1)
