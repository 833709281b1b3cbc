-- A retried load skips ids already stored, checks the rest and appends them in
-- stored form, or refuses the whole batch if any remaining row breaks a rule.
WITH remaining AS (
    SELECT * FROM clean_batch b
    WHERE NOT EXISTS (SELECT 1 FROM txn_history h WHERE h.id_transaccion = b.id_transaccion)
),
check_result AS (
    SELECT count(*) > 0 AS refused
    FROM remaining r
    WHERE r.id_transaccion IS NULL OR r.id_cliente IS NULL OR r.fecha_hora IS NULL OR r.es_monto_inusual IS NULL
       OR (r.monto_usd IS NOT NULL
            AND (isinf(r.monto_usd) OR isnan(r.monto_usd)
                 OR round(TRY_CAST(CAST(r.monto_usd AS VARCHAR) AS DECIMAL(38,10)), 2) < 0
                 OR abs(round(TRY_CAST(CAST(r.monto_usd AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 10000000000))
       OR (r.tipo_comercio IS NOT NULL AND r.tipo_comercio NOT IN ('nacional', 'internacional'))
       OR (r.estado_transaccion IS NOT NULL AND r.estado_transaccion NOT IN ('aprobada', 'rechazada', 'pendiente'))
       OR r.id_transaccion IN (SELECT id_transaccion FROM remaining GROUP BY id_transaccion HAVING count(*) > 1)
)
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
FROM remaining
WHERE NOT (SELECT refused FROM check_result)
