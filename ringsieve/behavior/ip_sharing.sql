-- How many addresses each device uses and how widely they are shared.
-- uses: device_orders
SELECT device_id,
    nullif(count(DISTINCT valid_ip), 0) AS detail_unique_ip_cnt,
    detail_unique_ip_cnt / count(*) AS detail_ip_per_order,
    max(share) AS detail_ip_max_share,
    avg(share) AS detail_ip_mean_share,
    nullif(count(DISTINCT valid_ip) FILTER (share >= 5), 0) AS detail_gang_ip_cnt,
    detail_gang_ip_cnt / detail_unique_ip_cnt AS detail_gang_ip_ratio
FROM device_orders
LEFT JOIN (SELECT valid_ip, count(DISTINCT device_id) AS share FROM device_orders GROUP BY valid_ip) USING (valid_ip)
GROUP BY device_id
