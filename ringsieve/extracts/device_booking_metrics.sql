-- Price components and behaviour marks per device in the current period.
-- uses: period_profiles
SELECT device_id,
    flight_avg_discount, flight_min_discount, flight_pre_day_avg, flight_flight_size_avg, flight_add_price_sum,
    flight_pricedepth_sum, flight_voucher_sum, flight_express_price_sum, flight_service_fee_sum, flight_exp_cut_sum,
    flight_adult_price_sum, flight_adult_tax_sum, flight_bottom_price_order_cnt, flight_voucher_order_cnt,
    flight_scalper_cnt, flight_gp_cnt, flight_dxpd_cnt, flight_new_cnt, flight_fenxiao_cnt, flight_intercept_cnt,
    flight_combine_order_cnt, flight_night_order_cnt, flight_weekend_order_cnt, flight_distinct_dep_city_cnt,
    flight_distinct_arr_city_cnt
FROM period_profiles
WHERE period_name = 'cur'
