-- The orders from listed addresses, each under the entry that wins.
-- uses: timed_orders
WITH entries AS (
    SELECT entry_no, entry_name, regexp_replace(ip, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS listed,
        if(listed ILIKE '%x%', 'wildcard', 'exact') AS match_kind
    FROM ip_watchlist
    WHERE lower(listed) NOT IN ('', 'ip1')
)
SELECT order_no, device_id, clean_ip AS ip, match_kind, entry_no, entry_name, create_time,
    total_price AS order_amount, refund_apply_time IS NOT NULL AS has_refund
FROM timed_orders JOIN entries ON if(
    match_kind = 'exact',
    clean_ip = listed,
    starts_with(clean_ip, split_part(listed, '.', 1) || '.' || split_part(listed, '.', 2) || '.')
)
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY match_kind, entry_no) = 1
