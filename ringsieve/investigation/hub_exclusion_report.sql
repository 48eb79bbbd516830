-- What each limit of the gang searches excludes.
-- uses: device_profile_export, device_orders, keyed_tickets, period_entities
WITH mobiles AS (
    SELECT device_id, count(DISTINCT p_mobile) AS mobile_cnt
    FROM device_orders JOIN keyed_tickets USING (period_name, order_key)
    WHERE period_name = 'cur'
    GROUP BY ALL
), links AS (
    SELECT unnest(['user_list', 'pay_list', 'card_list', 'mobile_list']) AS limit_name, device_id AS subject, device_id,
        unnest([flight_distinct_user_id_cnt, flight_distinct_pay_tool_cnt, flight_uid_distinct_card_num_cnt, mobile_cnt])
            AS n,
        unnest([flight_distinct_user_id, flight_pay_tool_detail, flight_uid_card_info, flight_passenger_mobile_info])
            IS NULL AS excluded
    FROM device_profile_export LEFT JOIN mobiles USING (device_id)
    UNION ALL
    SELECT 'route', dep_city || '→' || arr_city AS route, device_id, 1, count(*) OVER (PARTITION BY route) > 30
    FROM device_orders WHERE route IS NOT NULL GROUP BY device_id, route HAVING count(*) >= 5
    UNION ALL
    SELECT 'shared_' || split_part(entity, ':', 1), entity[strpos(entity, ':') + 1:], device_id, 1,
        count(*) OVER (PARTITION BY entity) > 20
    FROM period_entities WHERE period_name = 'prev'
), sized AS (
    SELECT *, sum(n) OVER (PARTITION BY limit_name, subject) AS size,
        bool_and(excluded) OVER (PARTITION BY limit_name, device_id) AS emptied
    FROM links WHERE n > 0
)
SELECT limit_name,
    count(DISTINCT subject) AS subject_cnt,
    coalesce(sum(n), 0)::BIGINT AS link_cnt,
    count(DISTINCT subject) FILTER (excluded) AS excluded_subject_cnt,
    coalesce(sum(n) FILTER (excluded), 0)::BIGINT AS excluded_link_cnt,
    count(DISTINCT device_id) FILTER (excluded) AS affected_device_cnt,
    count(DISTINCT device_id) FILTER (emptied) AS emptied_device_cnt,
    first(subject ORDER BY size DESC, subject) AS largest_subject,
    coalesce(max(size), 0)::BIGINT AS largest_link_cnt
FROM unnest([
    'user_list', 'pay_list', 'card_list', 'mobile_list', 'route', 'shared_ip', 'shared_user', 'shared_card',
    'shared_mobile'
]) AS limits (limit_name)
LEFT JOIN sized USING (limit_name)
GROUP BY limit_name
