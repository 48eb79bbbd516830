-- Totals of the orders from listed addresses: overall, per community and per device.
-- uses: watchlist_matches, device_communities
SELECT level_name, group_id, count(*) AS order_cnt, count(DISTINCT device_id) AS device_cnt,
    count(DISTINCT ip) AS ip_cnt,
    count(*) FILTER (has_refund) AS refund_cnt, coalesce(sum(order_amount), 0)::DECIMAL(18, 2) AS amount,
    min(create_time) AS first_time, max(create_time) AS last_time,
    coalesce(list_sort(list(DISTINCT entry_name) FILTER (entry_name IS NOT NULL)), [])[:3] AS entry_names
FROM (
    SELECT *, unnest(['total', 'community', 'device']) AS level_name,
        unnest(['all', coalesce(community, '-1'), device_id]) AS group_id
    FROM watchlist_matches LEFT JOIN device_communities USING (device_id)
)
GROUP BY ALL
