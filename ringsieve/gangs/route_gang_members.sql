-- The devices of the route graph's components with at least three devices.
-- uses: route_edges
WITH RECURSIVE links AS (
    SELECT DISTINCT a.device_id AS one, b.device_id AS other FROM route_edges a JOIN route_edges b USING (route)
), reach (device_id, root) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, root FROM reach JOIN links ON one = device_id WHERE root < other
), members AS (
    SELECT device_id, min(root) AS root FROM reach GROUP BY device_id
)
SELECT root AS route_gang, device_id FROM members QUALIFY count(*) OVER (PARTITION BY root) >= 3
