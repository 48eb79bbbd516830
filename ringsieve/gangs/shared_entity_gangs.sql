-- The previous period's gangs: connected groups of at least three devices.
-- uses: shared_entity_pairs
WITH RECURSIVE links AS (
    SELECT device_a AS one, device_b AS other FROM shared_entity_pairs
    UNION ALL SELECT device_b, device_a FROM shared_entity_pairs
), reach (device_id, root) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, root FROM reach JOIN links ON one = device_id WHERE root < other
), members AS (
    SELECT device_id, min(root) AS root FROM reach GROUP BY device_id
)
SELECT device_id, root AS prev_gang, count(*) OVER (PARTITION BY root) AS gang_size FROM members QUALIFY gang_size >= 3
