-- The stored table after pending rows got the first acceptable final status in the feed.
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
typed AS (
    SELECT r.*, f.arrived_at, CASE WHEN r.monto_usd IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None') THEN NULL
                ELSE TRY_CAST(r.monto_usd AS DOUBLE) END AS amount
    FROM raw r JOIN feed_files f ON r.feed_file = f.file_name
    WHERE r.feed_file NOT IN (SELECT feed_file FROM raw WHERE bad_time OR bad_amount)
      AND r.estado_transaccion IN ('aprobada', 'rechazada')
      AND r.fecha_hora IS NOT NULL
      AND (r.tipo_comercio IS NULL OR r.tipo_comercio IN ('nacional', 'internacional'))
),
cents AS (
    SELECT *, CASE WHEN isfinite(amount) THEN round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2) END AS rounded
    FROM typed
),
final AS (
    SELECT * FROM cents
    WHERE amount IS NULL OR (rounded >= 0 AND rounded < 10000000000)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id_transaccion, id_cliente ORDER BY arrived_at, feed_file, line_no) = 1
)
SELECT h.id_transaccion,
       h.id_cliente,
       CASE WHEN n.feed_file IS NULL THEN h.fecha_hora
            ELSE CAST(CAST(replace(n.fecha_hora, 'T', ' ') AS TIMESTAMP) AS TIMESTAMPTZ) END AS fecha_hora,
       CAST(CASE WHEN n.feed_file IS NULL THEN h.monto_usd
                 WHEN n.amount IS NULL AND n.estado_transaccion = 'rechazada' THEN 0
                 ELSE n.rounded END AS DECIMAL(12,2)) AS monto_usd,
       CASE WHEN n.feed_file IS NULL THEN h.tipo_comercio ELSE n.tipo_comercio END AS tipo_comercio,
       coalesce(n.estado_transaccion, h.estado_transaccion) AS estado_transaccion,
       CASE WHEN n.feed_file IS NULL THEN h.es_monto_inusual
            ELSE coalesce(n.amount > 1500 AND n.tipo_comercio = 'internacional', false) END AS es_monto_inusual
FROM txn_history h
LEFT JOIN final n
  ON h.estado_transaccion = 'pendiente' AND n.id_transaccion = h.id_transaccion AND n.id_cliente = h.id_cliente
