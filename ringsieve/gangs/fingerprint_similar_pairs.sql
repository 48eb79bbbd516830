-- Every pair of busy devices whose habits are alike.
-- uses: device_fingerprints
WITH elements AS (
    SELECT DISTINCT * FROM (
        SELECT device_id, unnest(
            list_transform(routes || route_pairs, lambda route: 'r' || route)
            || list_transform(bands, lambda band: 'b' || band) || list_transform(flights, lambda flight: 'f' || flight)
        ) AS element
        FROM device_fingerprints
        WHERE period_name = 'cur' AND order_cnt > 5
    )
), common AS (
    SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS n,
        count(*) FILTER (element[1] = 'r') AS routes,
        count(*) FILTER (element[1] = 'b') AS bands, count(*) FILTER (element[1] = 'f') AS flights
    FROM elements a JOIN elements b USING (element)
    WHERE a.device_id <= b.device_id
    GROUP BY ALL
), sizes AS (
    SELECT * FROM common WHERE device_a = device_b AND n >= 4
)
SELECT c.device_a, c.device_b,
    0.4 * (c.routes / (a.routes + b.routes - c.routes)) + 0.2 * (c.bands / greatest(a.bands + b.bands - c.bands, 1))
        + 0.4 * (c.flights / greatest(a.flights + b.flights - c.flights, 1)) AS similarity,
    c.n / (a.n + b.n - c.n) AS element_jaccard
FROM common c JOIN sizes a ON a.device_a = c.device_a JOIN sizes b ON b.device_b = c.device_b
WHERE c.device_a < c.device_b AND round(similarity, 9) >= 0.3
