-- The nodes, components and gangs of the identity graph.
-- uses: identity_components
SELECT count(*) AS node_cnt,
    round(coalesce(sum(1 / component_size), 0))::BIGINT AS component_cnt,
    count(DISTINCT community) AS gang_cnt,
    count(DISTINCT community) FILTER (component_size >= 10) AS high_risk_gang_cnt,
    coalesce(max(component_size) FILTER (community IS NOT NULL), 0) AS largest_gang_size
FROM identity_components
