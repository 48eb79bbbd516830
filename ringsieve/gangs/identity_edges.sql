-- One edge per profiled device and clean identity.
-- uses: device_profile_export
WITH spellings AS (
    SELECT device_id, 'user' AS entity_type, unnest(flight_distinct_user_id) AS text FROM device_profile_export
    UNION ALL SELECT device_id, 'pay', unnest(flight_pay_tool_detail) FROM device_profile_export
    UNION ALL SELECT device_id, 'card', unnest(flight_uid_card_info) FROM device_profile_export
    UNION ALL SELECT device_id, 'mobile', unnest(flight_passenger_mobile_info) FROM device_profile_export
)
SELECT device_id, entity_type || '::' || entity_value AS entity_node, entity_type, entity_value, count(*) AS weight
FROM (SELECT *, regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS entity_value FROM spellings)
WHERE lower(entity_value) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na')
GROUP BY ALL
