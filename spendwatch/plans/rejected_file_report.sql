-- Per rejected feed file: sender, arrival, rows, unparsable values and the first one.
WITH raw AS (
    SELECT c.*,
           (c.fecha_hora IS NOT NULL
            AND NOT coalesce(regexp_full_match(c.fecha_hora, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                             AND TRY_CAST(replace(c.fecha_hora, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS bad_time,
           (c.monto_usd IS NOT NULL
            AND c.monto_usd NOT IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'inf', '-inf')
            AND NOT regexp_full_match(c.monto_usd, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS bad_amount
    FROM card_feed c
),
errors AS (
SELECT r.feed_file, r.line_no, 'fecha_hora' AS field, r.fecha_hora AS value, f.sender
FROM raw r LEFT JOIN feed_files f ON f.file_name = r.feed_file
WHERE r.bad_time
UNION ALL
SELECT r.feed_file, r.line_no, 'monto_usd', r.monto_usd, f.sender
FROM raw r LEFT JOIN feed_files f ON f.file_name = r.feed_file
WHERE r.bad_amount
),
counts AS (
    SELECT feed_file, count(*) AS rows_read FROM card_feed GROUP BY feed_file
),
per_file AS (
    SELECT feed_file,
           count(*) AS bad_values,
           arg_min(line_no, (line_no, CASE WHEN field = 'fecha_hora' THEN 0 ELSE 1 END)) AS first_line,
           arg_min(field, (line_no, CASE WHEN field = 'fecha_hora' THEN 0 ELSE 1 END)) AS first_field,
           arg_min(value, (line_no, CASE WHEN field = 'fecha_hora' THEN 0 ELSE 1 END)) AS first_value
    FROM errors
    GROUP BY feed_file
)
SELECT f.file_name, f.sender, f.arrived_at, CAST(c.rows_read AS BIGINT) AS rows_read, p.bad_values,
       p.first_line, p.first_field, p.first_value
FROM feed_files f
JOIN per_file p ON p.feed_file = f.file_name
JOIN counts c ON c.feed_file = f.file_name
