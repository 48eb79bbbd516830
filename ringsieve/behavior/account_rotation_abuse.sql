-- How often each device switches account, and how its compensation spreads over its accounts.
-- uses: order_money
WITH recent AS (
    SELECT device_id, clean_user, create_time::DATE AS day,
        clean_user <> lag(clean_user) OVER (PARTITION BY device_id ORDER BY create_time, order_no) AS switched,
        CASE WHEN row_number() OVER (PARTITION BY device_id, order_key ORDER BY create_time, order_no) = 1
            AND compensation > 0 THEN compensation ELSE 0
        END AS payout,
        count(DISTINCT clean_user) OVER (PARTITION BY device_id, create_time::DATE) AS accounts_that_day
    FROM order_money
    WHERE has_device AND clean_user IS NOT NULL AND create_time::DATE BETWEEN DATE '2026-07-28' AND DATE '2026-08-26'
), accounts AS (
    SELECT device_id, clean_user, sum(payout) AS paid FROM recent GROUP BY ALL
), differences AS (
    SELECT device_id, sum(abs(a.paid - b.paid))::DOUBLE / 2 AS difference
    FROM accounts a JOIN accounts b USING (device_id)
    GROUP BY ALL
)
SELECT device_id, count(*) AS order_cnt,
    count(DISTINCT clean_user) AS account_cnt,
    count(*) FILTER (switched) AS switch_cnt,
    switch_cnt / order_cnt AS switch_rate,
    max(accounts_that_day) AS max_accounts_per_day,
    sum(payout)::DECIMAL(18, 2) AS comp_amount,
    count(DISTINCT clean_user) FILTER (payout > 0) AS comp_account_cnt,
    comp_account_cnt / account_cnt AS comp_account_rate,
    max(difference) / nullif(account_cnt * comp_amount::DOUBLE, 0) AS comp_gini
FROM recent JOIN differences USING (device_id)
GROUP BY device_id
