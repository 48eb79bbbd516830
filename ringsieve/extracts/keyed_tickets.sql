-- Ticket rows with their order key, their period and their clean card and mobile.
SELECT *,
    CASE WHEN o_dom_inter = 1 THEN o_main_order_no ELSE o_order_no END AS order_key,
    CASE WHEN dt >= DATE '2026-05-29' THEN 'cur' WHEN dt >= DATE '2026-02-28' THEN 'prev' END AS period_name,
    regexp_replace(p_card_num, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS trimmed_card,
    CASE WHEN lower(trimmed_card) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na') THEN trimmed_card END AS card,
    regexp_replace(p_mobile, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS trimmed_mobile,
    CASE WHEN lower(trimmed_mobile) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na') THEN trimmed_mobile END AS mobile
FROM tickets
