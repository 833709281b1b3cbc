-- Approved stored rows only, with the columns the spend-jump report carries.
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, es_monto_inusual
FROM txn_history
WHERE estado_transaccion = 'aprobada'
