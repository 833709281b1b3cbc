-- The waiting batch in the stored table's types: wall-clock times read as
-- UTC, amounts rounded to cents.
SELECT id_transaccion,
       id_cliente,
       CAST(fecha_hora AS VARCHAR)::TIMESTAMPTZ AS fecha_hora,
       CAST(monto_usd AS DECIMAL(12,2)) AS monto_usd,
       tipo_comercio,
       estado_transaccion,
       es_monto_inusual
FROM clean_batch
