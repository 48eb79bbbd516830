-- The devices on the two sides of every gang transition.
-- uses: gang_transitions, gang_members, screened_profiles
SELECT prev_gang, cur_gang, period_name AS side, device_id,
    count(*) OVER (PARTITION BY prev_gang, cur_gang, device_id) = 2 AS on_both_sides,
    coalesce(flight_total_order_cnt, 0) AS order_cnt,
    coalesce(flight_refund_order_cnt, 0) AS refund_cnt,
    coalesce(flight_comp_total_amount, 0)::DECIMAL(18, 2) AS comp_amount
FROM gang_transitions
JOIN gang_members ON gang = if(period_name = 'prev', prev_gang, cur_gang)
LEFT JOIN screened_profiles USING (period_name, device_id)
