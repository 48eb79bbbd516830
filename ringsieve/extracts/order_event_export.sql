-- One row per lifecycle event, passenger and pay tool of the conspicuous devices' current orders.
-- uses: device_orders, keyed_tickets, payment_tools, paid_claims
WITH kept AS (
    SELECT device_id FROM device_orders WHERE period_name = 'cur' GROUP BY device_id
    HAVING count(*) > 5 AND (
        count(*) FILTER (pay_ok = 1) > count(*) / 2 OR count(DISTINCT user_id) >= 2 OR count(DISTINCT ip) >= 5
        OR bool_or(is_scalper = '是')
    )
), happenings AS (
    SELECT *, unnest([
        {event_type: 'create', event_time: create_time, logged: true},
        {event_type: 'pay', event_time: pay_time, logged: pay_ok = 1},
        {event_type: 'ticket', event_time: ticket_time, logged: is_ticket_success = 1},
        {event_type: 'refund_apply', event_time: refund_apply_time, logged: true},
        {event_type: 'refund_done', event_time: refund_complete_time, logged: true},
        {event_type: 'cancel', event_time: last_updated, logged: cancelled}
    ], recursive := true)
    FROM device_orders JOIN kept USING (device_id)
    WHERE period_name = 'cur'
)
SELECT dt, device_id, order_no, order_key, user_id, event_type, event_time, ip, ip_country, ip_province, ip_city,
    dep_city, arr_city, tool AS pay_tool_id, p_card_num, p_mobile, total_price AS order_amount,
    CASE WHEN event_type = 'refund_done' THEN ledger_refund END::DECIMAL(18, 2) AS refund_amount,
    CASE WHEN event_type = 'refund_done' THEN compensation END::DECIMAL(18, 2) AS compensation_amount
FROM happenings
LEFT JOIN (
    SELECT DISTINCT order_key, p_passenger_name, p_card_num, p_mobile FROM keyed_tickets WHERE period_name = 'cur'
) USING (order_key)
LEFT JOIN (
    SELECT DISTINCT orderid AS user_order_no, tool FROM payment_tools WHERE dt >= DATE '2026-05-29'
) USING (user_order_no)
LEFT JOIN (
    SELECT orderid AS user_order_no, coalesce(sum(amt) FILTER (opertype = '退款'), 0) AS ledger_refund
    FROM payments WHERE d >= DATE '2026-05-29' GROUP BY orderid
) USING (user_order_no)
LEFT JOIN (
    SELECT order_key,
        CASE WHEN count(DISTINCT total_amount) > 1 THEN sum(total_amount) ELSE min(total_amount) END AS compensation
    FROM paid_claims WHERE claim_time >= DATE '2026-05-29' GROUP BY order_key
) USING (order_key)
WHERE logged AND (event_type = 'create' OR event_time IS NOT NULL)
