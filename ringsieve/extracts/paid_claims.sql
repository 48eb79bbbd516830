-- The compensation claims that were paid, as of the newest snapshot.
SELECT order_no AS order_key, create_time AS claim_time, total_amount
FROM compensations
WHERE dt = (SELECT max(dt) FROM compensations) AND compensation_status = 'pay_success' AND total_amount IS NOT NULL
