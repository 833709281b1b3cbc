-- Stored rows whose status is exactly 'aprobada'.
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, estado_transaccion, es_monto_inusual
FROM txn_history
WHERE estado_transaccion = 'aprobada'
