-- Announced CSV files: new, missing, damaged, or repeats of an earlier complete one.
WITH landed AS (
    SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no) AS content
    FROM csv_lines
    GROUP BY file_name
),
checked AS (
    SELECT f.*, content,
           content IS NOT NULL AND strlen(content) = n_bytes AND md5(content) = lower(f.md5) AS whole
    FROM csv_files f LEFT JOIN landed USING (file_name)
),
ranked AS (
    SELECT *, first_value(file_name) OVER (PARTITION BY whole, content ORDER BY arrived_at, file_name) AS first_file
    FROM checked
)
SELECT file_name,
       sender,
       arrived_at,
       CASE WHEN content IS NULL THEN 'missing' WHEN NOT whole THEN 'damaged'
            WHEN first_file <> file_name THEN 'repeat' ELSE 'new' END AS status,
       CASE WHEN whole AND first_file <> file_name THEN first_file END AS repeat_of,
       CAST(coalesce(strlen(content), 0) AS BIGINT) AS bytes_landed
FROM ranked
