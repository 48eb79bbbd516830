-- The addresses, accounts, cards and mobiles of each device in each period.
-- uses: timed_orders, keyed_tickets
SELECT DISTINCT * FROM (
    SELECT period_name, device_id,
        unnest(['ip:' || valid_ip, 'user:' || clean_user, 'card:' || card, 'mobile:' || mobile]) AS entity
    FROM timed_orders LEFT JOIN keyed_tickets USING (period_name, order_key)
)
WHERE entity IS NOT NULL
