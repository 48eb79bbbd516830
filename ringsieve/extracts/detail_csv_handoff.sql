-- The current order detail after its trip through CSV, which cannot tell empty text from none.
-- uses: order_detail_export
SELECT * REPLACE (
    nullif(order_no, '') AS order_no,
    nullif(order_key, '') AS order_key,
    nullif(user_order_no, '') AS user_order_no,
    nullif(user_id, '') AS user_id,
    nullif(ip, '') AS ip,
    nullif(ip_city, '') AS ip_city,
    nullif(ip_country, '') AS ip_country,
    nullif(ip_province, '') AS ip_province,
    nullif(dep_city, '') AS dep_city,
    nullif(arr_city, '') AS arr_city,
    nullif(pay_tool_id, '') AS pay_tool_id
)
FROM order_detail_export
WHERE period_name = 'cur'
