-- Spend alerts the feed's new, storable rows raise against full history, per sender and feed day.
WITH files AS (
    SELECT file_name, arrived_at, feed_date, sender,
           list_contains(string_split(header, ','), 'canal') AS has_canal
    FROM feed_files
),
raw AS (
    SELECT c.*,
           (c.fecha_hora IS NOT NULL
            AND NOT coalesce(regexp_full_match(c.fecha_hora, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                             AND TRY_CAST(replace(c.fecha_hora, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS bad_time,
           (c.monto_usd IS NOT NULL
            AND c.monto_usd NOT IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'inf', '-inf')
            AND NOT regexp_full_match(c.monto_usd, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS bad_amount
    FROM card_feed c
),
rejected AS (
    SELECT feed_file FROM raw GROUP BY feed_file HAVING bool_or(bad_time OR bad_amount)
),
scan AS (
    SELECT r.id_transaccion,
           r.id_cliente,
           CAST(replace(r.fecha_hora, 'T', ' ') AS TIMESTAMP) AS fecha_hora,
           CASE WHEN r.monto_usd IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None') THEN NULL
                WHEN r.monto_usd = 'inf' THEN CAST('inf' AS DOUBLE)
                WHEN r.monto_usd = '-inf' THEN CAST('-inf' AS DOUBLE)
                ELSE CAST(r.monto_usd AS DOUBLE) END AS monto_usd,
           r.tipo_comercio,
           r.estado_transaccion,
           CASE WHEN f.has_canal THEN r.canal END AS canal,
           r.feed_file,
           r.line_no,
           f.arrived_at,
           f.feed_date,
           f.sender
    FROM raw r
    JOIN files f ON r.feed_file = f.file_name
    WHERE r.feed_file NOT IN (SELECT feed_file FROM rejected)
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_transaccion ORDER BY arrived_at, feed_file, line_no) AS rn
    FROM scan
),
clean AS (
    SELECT id_transaccion,
           id_cliente,
           fecha_hora,
           CASE WHEN monto_usd IS NULL AND estado_transaccion = 'rechazada' THEN 0.0 ELSE monto_usd END AS monto_usd,
           tipo_comercio,
           estado_transaccion,
           canal,
           coalesce(monto_usd > 1500 AND tipo_comercio = 'internacional', false) AS es_monto_inusual,
           feed_file,
           line_no,
           (monto_usd IS NULL AND estado_transaccion = 'rechazada') AS filled
    FROM ranked
    WHERE rn = 1
),
fresh AS (
    SELECT *
    FROM clean r
    WHERE NOT coalesce(
            r.id_transaccion IS NULL OR r.id_cliente IS NULL OR r.fecha_hora IS NULL OR r.es_monto_inusual IS NULL
            OR (r.monto_usd IS NOT NULL
                AND (isinf(r.monto_usd) OR isnan(r.monto_usd)
                     OR round(TRY_CAST(CAST(r.monto_usd AS VARCHAR) AS DECIMAL(38,10)), 2) < 0
                     OR abs(round(TRY_CAST(CAST(r.monto_usd AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 10000000000))
            OR (r.tipo_comercio IS NOT NULL AND r.tipo_comercio NOT IN ('nacional', 'internacional'))
            OR (r.estado_transaccion IS NOT NULL AND r.estado_transaccion NOT IN ('aprobada', 'rechazada', 'pendiente')),
          false)
      AND NOT EXISTS (SELECT 1 FROM txn_history h WHERE h.id_transaccion = r.id_transaccion)
),
combined AS (
    SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, estado_transaccion, es_monto_inusual
    FROM txn_history
    UNION ALL
    SELECT id_transaccion,
           id_cliente,
           CAST(fecha_hora AS VARCHAR)::TIMESTAMPTZ,
           CAST(CAST(CAST(monto_usd AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(12,2)),
           estado_transaccion,
           es_monto_inusual
    FROM fresh
),
alerts AS (
    SELECT id_transaccion, id_cliente, es_monto_inusual
    FROM (
        SELECT *,
               CAST(round(monto_usd * 100) AS BIGINT) AS cur_cents,
               CAST(round(monto_anterior * 100) AS BIGINT) AS prev_cents
        FROM (
            SELECT *,
                   LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS monto_anterior
            FROM combined
            WHERE estado_transaccion = 'aprobada'
        )
    )
    WHERE prev_cents > 0 AND cur_cents IS NOT NULL AND cur_cents >= 5 * prev_cents
),
alert_rows AS (
    SELECT f.sender, f.feed_date, a.id_cliente, a.es_monto_inusual
    FROM alerts a
    JOIN fresh n ON n.id_transaccion = a.id_transaccion
    JOIN feed_files f ON f.file_name = n.feed_file
),
per_file AS (
    SELECT f.sender, f.feed_date,
           (SELECT count(*) FROM fresh n WHERE n.feed_file = f.file_name AND n.estado_transaccion = 'aprobada') AS approved
    FROM feed_files f
),
file_totals AS (
    SELECT sender, feed_date, count(*) AS files, sum(approved) AS new_approved_rows
    FROM per_file
    GROUP BY ALL
),
alert_totals AS (
    SELECT sender, feed_date,
           count(*) AS alerts,
           count(*) FILTER (WHERE es_monto_inusual) AS critical_alerts,
           count(DISTINCT id_cliente) AS customers
    FROM alert_rows
    GROUP BY ALL
)
SELECT t.sender,
       t.feed_date,
       CAST(t.files AS BIGINT) AS files,
       CAST(t.new_approved_rows AS BIGINT) AS new_approved_rows,
       CAST(coalesce(a.alerts, 0) AS BIGINT) AS alerts,
       CAST(coalesce(a.critical_alerts, 0) AS BIGINT) AS critical_alerts,
       CAST(coalesce(a.customers, 0) AS BIGINT) AS customers
FROM file_totals t
LEFT JOIN alert_totals a ON a.sender IS NOT DISTINCT FROM t.sender AND a.feed_date IS NOT DISTINCT FROM t.feed_date
ORDER BY t.feed_date, t.sender
