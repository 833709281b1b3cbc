-- Batch rows whose id is already stored, and whether the stored row is the
-- same once the batch row is in stored form.
WITH batch AS (
    SELECT id_transaccion,
           id_cliente,
           CAST(fecha_hora AS VARCHAR)::TIMESTAMPTZ AS fecha_hora,
           CAST(monto_usd AS DECIMAL(12,2)) AS monto_usd,
           tipo_comercio,
           estado_transaccion,
           es_monto_inusual
    FROM clean_batch
)
SELECT b.id_transaccion,
       (b.id_cliente IS NOT DISTINCT FROM h.id_cliente
        AND b.fecha_hora IS NOT DISTINCT FROM h.fecha_hora
        AND b.monto_usd IS NOT DISTINCT FROM h.monto_usd
        AND b.tipo_comercio IS NOT DISTINCT FROM h.tipo_comercio
        AND b.estado_transaccion IS NOT DISTINCT FROM h.estado_transaccion
        AND b.es_monto_inusual IS NOT DISTINCT FROM h.es_monto_inusual) AS identical
FROM batch b
JOIN txn_history h ON h.id_transaccion = b.id_transaccion
