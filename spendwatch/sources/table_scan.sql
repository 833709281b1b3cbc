-- The whole stored table.
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, estado_transaccion, es_monto_inusual
FROM txn_history
