-- The previous period's gangs that lost devices, and whether those devices' entities are still in use.
-- uses: shared_entity_gangs, timed_orders, period_entities
SELECT prev_gang, gang_size, count(*) AS escaped_devs, count(*) / gang_size AS escape_ratio,
    bool_or(device_id IN (
        SELECT device_id FROM period_entities
        WHERE period_name = 'prev' AND entity IN (SELECT entity FROM period_entities WHERE period_name = 'cur')
    )) AS entities_still_alive
FROM shared_entity_gangs
WHERE device_id NOT IN (SELECT device_id FROM timed_orders WHERE period_name = 'cur')
GROUP BY prev_gang, gang_size
