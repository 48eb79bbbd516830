-- The devices that have an identity community.
-- uses: identity_components
SELECT node AS device_id, community FROM identity_components WHERE node_type = 'device' AND community IS NOT NULL
