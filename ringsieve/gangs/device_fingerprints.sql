-- Each device's routes, route sequences, price levels and flights per period.
-- uses: timed_orders, keyed_tickets
WITH trips AS (
    SELECT period_name, device_id, order_no, order_key, band,
        coalesce(dep_city, '?') || '>' || coalesce(arr_city, '?') AS route,
        lag(route) OVER (PARTITION BY period_name, device_id ORDER BY create_time, order_no) || '|' || route
            AS route_pair
    FROM timed_orders
    WHERE period_name IS NOT NULL
)
SELECT period_name, device_id, count(DISTINCT order_no) AS order_cnt,
    list_sort(list(DISTINCT route)) AS routes,
    coalesce(list_sort(list(DISTINCT route_pair) FILTER (route_pair IS NOT NULL)), []) AS route_pairs,
    coalesce(list_sort(list(DISTINCT band) FILTER (band IS NOT NULL)), []) AS bands,
    coalesce(list_sort(list(DISTINCT s_flight_num) FILTER (s_flight_num IS NOT NULL)), []) AS flights
FROM trips LEFT JOIN keyed_tickets USING (period_name, order_key)
GROUP BY ALL
