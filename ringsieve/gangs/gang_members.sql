-- The members of the gangs of both periods.
-- uses: shared_entity_gangs, device_communities
SELECT 'prev' AS period_name, prev_gang AS gang, device_id FROM shared_entity_gangs
UNION ALL
SELECT 'cur', community, device_id FROM device_communities QUALIFY count(*) OVER (PARTITION BY community) >= 3
