-- Each device's orders on a route and price level that several devices of its community share.
-- uses: timed_orders, device_communities
WITH placed AS (
    SELECT device_id, community IS NOT NULL AND band IS NOT NULL
        AND count(DISTINCT device_id) OVER (PARTITION BY community, band, dep_city, arr_city) >= 3 AS strong
    FROM timed_orders LEFT JOIN device_communities USING (device_id)
)
SELECT device_id, count(*) FILTER (strong) AS band_strong_order_cnt, avg(strong::INT) AS band_strong_ratio
FROM placed
GROUP BY device_id
