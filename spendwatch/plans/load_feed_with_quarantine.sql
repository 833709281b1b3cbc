-- What becomes of each feed row when every row is judged alone.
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
    SELECT r.*, f.arrived_at,
           CASE WHEN NOT bad_amount THEN CASE WHEN r.monto_usd IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None') THEN NULL
                ELSE TRY_CAST(r.monto_usd AS DOUBLE) END END AS amount
    FROM raw r LEFT JOIN feed_files f ON r.feed_file = f.file_name
),
cents AS (
    SELECT *, CASE WHEN isfinite(amount) THEN round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2) END AS rounded
    FROM typed
),
judged AS (
    SELECT *,
           list_filter([
               CASE WHEN bad_time OR bad_amount THEN 'unparsable' END,
               CASE WHEN id_transaccion IS NULL OR id_cliente IS NULL OR fecha_hora IS NULL THEN 'not_null' END,
               CASE WHEN amount IS NOT NULL AND (rounded IS NULL OR rounded < 0 OR rounded >= 10000000000) THEN 'amount_range' END,
               CASE WHEN tipo_comercio NOT IN ('nacional', 'internacional') THEN 'merchant_domain' END,
               CASE WHEN estado_transaccion NOT IN ('aprobada', 'rechazada', 'pendiente') THEN 'status_domain' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM cents
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_transaccion, len(reasons) = 0 ORDER BY arrived_at, feed_file, line_no) AS rn
    FROM judged
)
SELECT feed_file,
       line_no,
       id_transaccion,
       CASE WHEN len(reasons) > 0 THEN 'quarantined'
            WHEN id_transaccion IN (SELECT id_transaccion FROM txn_history) THEN 'already_stored'
            WHEN rn = 1 THEN 'stored'
            ELSE 'repeat' END AS outcome,
       reasons
FROM ranked
