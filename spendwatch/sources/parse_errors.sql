-- Each unparsable time or amount of the feed, with the file's sender.
WITH raw AS (
    SELECT c.*,
           (c.fecha_hora IS NOT NULL
            AND NOT coalesce(regexp_full_match(c.fecha_hora, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                             AND TRY_CAST(replace(c.fecha_hora, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS bad_time,
           (c.monto_usd IS NOT NULL
            AND c.monto_usd NOT IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'inf', '-inf')
            AND NOT regexp_full_match(c.monto_usd, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS bad_amount
    FROM card_feed c
)
SELECT r.feed_file, r.line_no, 'fecha_hora' AS field, r.fecha_hora AS value, f.sender
FROM raw r LEFT JOIN feed_files f ON f.file_name = r.feed_file
WHERE r.bad_time
UNION ALL
SELECT r.feed_file, r.line_no, 'monto_usd', r.monto_usd, f.sender
FROM raw r LEFT JOIN feed_files f ON f.file_name = r.feed_file
WHERE r.bad_amount
