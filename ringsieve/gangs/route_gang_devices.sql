-- The members of each route gang with their activity and identity community.
-- uses: route_gang_members, timed_orders, device_communities
SELECT route_gang, device_id, community, count(*) OVER (PARTITION BY route_gang, community) AS same_community_cnt,
    count(*) AS order_cnt, count(DISTINCT valid_ip) AS ip_cnt, count(refund_apply_time) AS refund_cnt,
    coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS amount
FROM timed_orders JOIN route_gang_members USING (device_id) LEFT JOIN device_communities USING (device_id)
GROUP BY route_gang, device_id, community
