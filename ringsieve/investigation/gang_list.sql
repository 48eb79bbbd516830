-- The identity communities by size, with their make-up and first nodes.
-- uses: identity_components
SELECT community,
    row_number() OVER (ORDER BY count(*) DESC, community) - 1 AS community_id,
    community_id // 20 + 1 AS page_no,
    count(*) AS community_size,
    count(*) FILTER (node_type = 'device') AS device_cnt,
    count(*) FILTER (node_type = 'user') AS user_cnt,
    count(*) FILTER (node_type = 'pay') AS pay_cnt,
    count(*) FILTER (node_type = 'card') AS card_cnt,
    count(*) FILTER (node_type = 'mobile') AS mob_cnt,
    (count(*) >= 10)::INT AS is_high_risk_gang,
    list(node ORDER BY node)[:500] AS nodes
FROM identity_components
WHERE community IS NOT NULL
GROUP BY community
