-- The overlapping pairs of an earlier and a later gang, and how they relate.
-- uses: gang_members, period_entities, device_fingerprints
WITH entities AS (
    SELECT DISTINCT period_name, gang, entity FROM gang_members JOIN period_entities USING (period_name, device_id)
), marks AS (
    SELECT period_name, gang, entity AS mark FROM entities
    UNION ALL SELECT period_name, gang, device_id FROM gang_members
), touching AS (
    SELECT DISTINCT a.gang AS prev_gang, b.gang AS cur_gang
    FROM marks a JOIN marks b USING (mark)
    WHERE a.period_name = 'prev' AND b.period_name = 'cur'
), sets AS (
    SELECT period_name, gang, list(device_id) AS devices,
        (SELECT coalesce(list(entity), []) FROM entities e WHERE e.period_name = m.period_name AND e.gang = m.gang)
            AS held,
        list_distinct(flatten(list(if(order_cnt = 1, routes, route_pairs)))) AS routes,
        list_distinct(flatten(list(bands))) AS bands,
        list_distinct(flatten(list(flights))) AS flights
    FROM gang_members m LEFT JOIN device_fingerprints USING (period_name, device_id)
    GROUP BY period_name, gang
), scored AS (
    SELECT prev_gang, cur_gang, len(a.devices) AS prev_devs, len(b.devices) AS cur_devs,
        len(list_intersect(a.devices, b.devices)) AS dev_survive,
        dev_survive / prev_devs AS dev_survive_ratio,
        len(list_intersect(a.held, b.held)) / greatest(list_unique(a.held || b.held), 1) AS entity_jaccard,
        0.4 * (len(list_intersect(a.routes, b.routes)) / greatest(list_unique(a.routes || b.routes), 1))
            + 0.2 * (len(list_intersect(a.bands, b.bands)) / greatest(list_unique(a.bands || b.bands), 1))
            + 0.4 * (len(list_intersect(a.flights, b.flights)) / greatest(list_unique(a.flights || b.flights), 1))
            AS fp_similarity,
        round(entity_jaccard::DECIMAL(18, 9), 3) >= 0.15 OR round(dev_survive_ratio::DECIMAL(18, 9), 3) >= 0.3
            AS same_ids,
        round(fp_similarity::DECIMAL(18, 9), 3) >= 0.25 AS same_habits
    FROM touching
    JOIN sets a ON a.period_name = 'prev' AND a.gang = prev_gang
    JOIN sets b ON b.period_name = 'cur' AND b.gang = cur_gang
)
SELECT * EXCLUDE (same_ids, same_habits),
    if(same_ids, if(same_habits, 'continued', 'pivoted'), if(same_habits, 'reskinned', 'weak')) AS transition
FROM scored
WHERE entity_jaccard >= 0.02 OR dev_survive_ratio >= 0.05
