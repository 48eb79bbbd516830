-- The distinct orders, whatever their device, with the terms that the other statements rely on.
SELECT *,
    uid AS device_id,
    uid IS NOT NULL AND uid NOT IN ('', ' ', 'null', 'NULL') AS has_device,
    CASE WHEN dom_inter = 1 THEN main_order_no ELSE order_no END AS order_key,
    CASE WHEN dt >= DATE '2026-05-29' THEN 'cur' WHEN dt >= DATE '2026-02-28' THEN 'prev' END AS period_name,
    regexp_replace(ip, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS trimmed_ip,
    CASE WHEN lower(trimmed_ip) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na') THEN trimmed_ip END AS clean_ip,
    CASE WHEN length(clean_ip) > 3 THEN clean_ip END AS valid_ip,
    regexp_replace(user_id, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS trimmed_user,
    CASE WHEN lower(trimmed_user) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na') THEN trimmed_user END AS clean_user,
    coalesce(status IN (12, 90, 91), false) AS cancelled,
    coalesce(status IN (39, 95, 93, 31, 30), false) AS refunded,
    (epoch_us(pay_time) - epoch_us(create_time)) / 1e6 AS create_pay,
    (epoch_us(ticket_time) - epoch_us(pay_time)) / 1e6 AS pay_ticket,
    (epoch_us(refund_apply_time) - epoch_us(pay_time)) / 1e6 AS pay_refund,
    trunc(pay_refund)::BIGINT AS refund_interval,
    round_even(total_price::DOUBLE / 50, 0)::BIGINT AS band
FROM (SELECT DISTINCT * FROM raw_orders)
