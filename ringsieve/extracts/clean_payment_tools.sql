-- The distinct clean pay tools of every payment number.
-- uses: payment_tools
SELECT DISTINCT orderid AS user_order_no,
    regexp_replace(tool, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS clean_tool
FROM payment_tools
WHERE lower(clean_tool) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na')
