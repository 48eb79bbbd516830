-- The pay tool of every payment attempt that has one.
SELECT orderid, dt, coalesce(cardnumf6l4join, nullif(regexp_extract(pay_json, '(?s)thirdUid":"(.*?)"', 1), '')) AS tool
FROM payment_accounts
WHERE tool IS NOT NULL
