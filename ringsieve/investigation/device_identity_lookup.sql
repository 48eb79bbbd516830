-- The community and the identities of each requested device.
-- uses: device_communities, identity_edges, device_profile_export
SELECT request_id, device_id, community,
    coalesce(list(entity_value ORDER BY entity_value) FILTER (entity_type = 'user'), []) AS user_ids,
    coalesce(list(entity_value ORDER BY entity_value) FILTER (entity_type = 'pay'), []) AS pay_tools,
    coalesce(list(entity_value ORDER BY entity_value) FILTER (entity_type = 'card'), []) AS cards,
    coalesce(list(entity_value ORDER BY entity_value) FILTER (entity_type = 'mobile'), []) AS mobiles,
    flight_distinct_user_id_cnt AS user_cnt,
    flight_distinct_pay_tool_cnt AS pay_tool_cnt,
    flight_uid_distinct_card_num_cnt AS card_cnt
FROM device_communities
JOIN identity_edges USING (device_id)
JOIN device_profile_export USING (device_id)
JOIN lookup_requests ON value_a = device_id AND request_kind = 'device'
GROUP BY ALL
