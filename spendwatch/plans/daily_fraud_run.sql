-- The latest feed day cleaned, loaded in stored form, and alerts over all history;
-- no rows when the strict load is refused (a rule broken, an id already stored,
-- or a file of the day carrying a column the table lacks).
WITH files AS (
    SELECT file_name, arrived_at, feed_date, sender,
           list_contains(string_split(header, ','), 'canal') AS has_canal
    FROM feed_files
    WHERE feed_date = (SELECT max(feed_date) FROM feed_files)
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
    WHERE c.feed_file IN (SELECT file_name FROM files)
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
check_result AS (
    SELECT count(*) > 0 AS refused
    FROM clean r
    WHERE r.id_transaccion IS NULL OR r.id_cliente IS NULL OR r.fecha_hora IS NULL OR r.es_monto_inusual IS NULL
       OR (r.monto_usd IS NOT NULL
            AND (isinf(r.monto_usd) OR isnan(r.monto_usd)
                 OR round(TRY_CAST(CAST(r.monto_usd AS VARCHAR) AS DECIMAL(38,10)), 2) < 0
                 OR abs(round(TRY_CAST(CAST(r.monto_usd AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 10000000000))
       OR (r.tipo_comercio IS NOT NULL AND r.tipo_comercio NOT IN ('nacional', 'internacional'))
       OR (r.estado_transaccion IS NOT NULL AND r.estado_transaccion NOT IN ('aprobada', 'rechazada', 'pendiente'))
       OR r.id_transaccion IN (SELECT id_transaccion FROM clean GROUP BY id_transaccion HAVING count(*) > 1)
       OR r.id_transaccion IN (SELECT id_transaccion FROM txn_history)
       OR (SELECT bool_or(has_canal) FROM files)
),
loaded AS (
    SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, estado_transaccion, es_monto_inusual
    FROM txn_history
    UNION ALL
    SELECT id_transaccion,
           id_cliente,
           CAST(fecha_hora AS VARCHAR)::TIMESTAMPTZ,
           CAST(CAST(CAST(monto_usd AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(12,2)),
           tipo_comercio,
           estado_transaccion,
           es_monto_inusual
    FROM clean
),
day_alerts AS (
    SELECT id_cliente,
           id_transaccion,
           fecha_hora,
           CAST(monto_anterior AS DECIMAL(12,2)) AS monto_anterior,
           CAST(monto_usd AS DECIMAL(12,2)) AS monto_actual,
           CAST(CAST((200 * cur_cents + prev_cents) // (2 * prev_cents) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS ratio_vs_anterior,
           es_monto_inusual,
           CASE WHEN es_monto_inusual THEN 'ALERTA CRITICA: monto inusual + salto brusco'
                ELSE 'ALERTA: salto brusco detectado' END AS nivel_alerta
    FROM (
        SELECT *,
               CAST(round(monto_usd * 100) AS BIGINT) AS cur_cents,
               CAST(round(monto_anterior * 100) AS BIGINT) AS prev_cents
        FROM (
            SELECT *,
                   LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS monto_anterior
            FROM loaded
            WHERE estado_transaccion = 'aprobada'
        )
    )
    WHERE prev_cents > 0 AND cur_cents IS NOT NULL AND cur_cents >= 5 * prev_cents
)
SELECT * FROM day_alerts
WHERE NOT (SELECT refused FROM check_result)
ORDER BY ratio_vs_anterior DESC, fecha_hora, id_transaccion
