-- The pairs of devices that shared at least two rare entities in the previous period.
-- uses: period_entities
WITH rare AS (
    SELECT * FROM period_entities WHERE period_name = 'prev' QUALIFY count(*) OVER (PARTITION BY entity) <= 20
)
SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS shared_cnt
FROM rare a JOIN rare b ON a.entity = b.entity AND a.device_id < b.device_id
GROUP BY ALL
HAVING count(*) >= 2
