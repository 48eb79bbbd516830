-- The first row of each device in each business line's latest file, cleaned and typed.
WITH dated AS (
    SELECT * EXCLUDE (file_name),
        regexp_extract(file_name, '^(\d\d\.\d\d\.\d\d|\d{4}-\d\d-\d\d)_(.+)\.csv$', ['day', 'line']) AS name,
        name['line'] AS biz_line,
        try_cast(if(length(name['day']) = 8, '20' || replace(name['day'], '.', '-'), name['day']) AS DATE)
            AS snapshot_date
    FROM line_exports
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY biz_line)
), cells AS (
    SELECT row_id, biz_line, snapshot_date, header,
        regexp_replace(cell, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS trimmed,
        CASE WHEN lower(trimmed) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na') THEN trimmed END AS text,
        CASE WHEN regexp_full_match(text, '-?\d+(\.0+)?') THEN try_cast(split_part(text, '.', 1) AS BIGINT) END
            AS whole,
        CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN try_cast(text AS DECIMAL(18, 2)) END AS amount,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN try_cast(text AS TIMESTAMP)
        END AS moment,
        CASE WHEN regexp_full_match(text, '\[\s*(("[^"]*"|''[^'']*'')\s*(,\s*("[^"]*"|''[^'']*'')\s*)*)?\]')
            THEN list_transform(regexp_extract_all(text, '("[^"]*"|''[^'']*'')'), lambda quoted: quoted[2:-2])
            ELSE list_transform(
                string_split(trim(text, '[]'), ','),
                lambda piece: regexp_replace(piece, '^[\s\v\x{85}\pZ"'']+|[\s\v\x{85}\pZ"'']+$', '', 'g')
            )
        END AS pieces,
        nullif(list_filter(
            list_transform(pieces, lambda piece: regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')),
            lambda piece: lower(piece) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na')
        ), []) AS elements
    FROM dated UNPIVOT (cell FOR header IN (COLUMNS(* EXCLUDE (row_id, name, biz_line, snapshot_date))))
), typed AS (
    SELECT row_id, biz_line, any_value(text) FILTER (header = 'device_id') AS device_id, snapshot_date,
        any_value(whole) FILTER (header = 'total_order_cnt') AS total_order_cnt,
        any_value(whole) FILTER (header = 'refund_order_cnt') AS refund_order_cnt,
        any_value(whole) FILTER (header = 'night_order_cnt') AS night_order_cnt,
        any_value(whole) FILTER (header = 'scalper_cnt') AS scalper_cnt,
        any_value(whole) FILTER (header = 'intercept_cnt') AS intercept_cnt,
        any_value(whole) FILTER (header = 'distinct_user_id_cnt') AS distinct_user_id_cnt,
        any_value(whole) FILTER (header = 'distinct_pay_tool_cnt') AS distinct_pay_tool_cnt,
        any_value(whole) FILTER (header = 'distinct_traveler_cnt') AS distinct_traveler_cnt,
        any_value(whole) FILTER (header = 'min_refund_pay_interval_sec') AS min_refund_pay_interval_sec,
        any_value(amount) FILTER (header = 'pay_ok_order_amount') AS pay_ok_order_amount,
        any_value(amount) FILTER (header = 'refund_amount') AS refund_amount,
        any_value(amount) FILTER (header = 'comp_total_amount') AS comp_total_amount,
        any_value(moment) FILTER (header = 'last_order_time') AS last_order_time,
        any_value(elements) FILTER (header = 'user_ids') AS user_ids,
        any_value(elements) FILTER (header = 'pay_tools') AS pay_tools
    FROM cells
    GROUP BY ALL
)
SELECT * EXCLUDE (row_id)
FROM typed
WHERE device_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY biz_line, device_id)
