-- The links of all devices, with the number of current orders and delivered rows that give each.
-- uses: all_orders, clean_payment_tools, keyed_tickets, export_ingest
WITH orders AS (
    SELECT * FROM all_orders WHERE has_device AND period_name = 'cur'
), uses (origin, line, device_id, entity_type, entity_value) AS (
    SELECT order_no, 'flight', device_id, 'user', clean_user FROM orders
    UNION SELECT order_no, 'flight', device_id, 'ip', valid_ip FROM orders
    UNION SELECT order_no, 'flight', device_id, 'pay', clean_tool
        FROM orders JOIN clean_payment_tools USING (user_order_no)
    UNION SELECT order_no, 'flight', device_id, 'card', card FROM orders JOIN keyed_tickets USING (order_key)
    UNION SELECT order_no, 'flight', device_id, 'mobile', mobile FROM orders JOIN keyed_tickets USING (order_key)
    UNION SELECT NULL, biz_line, device_id, 'user', unnest(user_ids) FROM export_ingest
    UNION SELECT NULL, biz_line, device_id, 'pay', unnest(pay_tools) FROM export_ingest
)
SELECT device_id, entity_type, entity_value, count(*) AS weight, list(DISTINCT line ORDER BY line) AS biz_lines
FROM uses
WHERE entity_value IS NOT NULL
GROUP BY ALL
