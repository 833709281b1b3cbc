-- The waiting batch in stored form when it arrives without a flag column:
-- every row takes the table's default, false.
SELECT id_transaccion,
       id_cliente,
       CAST(fecha_hora AS VARCHAR)::TIMESTAMPTZ AS fecha_hora,
       CAST(CAST(CAST(monto_usd AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(12,2)) AS monto_usd,
       tipo_comercio,
       estado_transaccion,
       false AS es_monto_inusual
FROM clean_batch
