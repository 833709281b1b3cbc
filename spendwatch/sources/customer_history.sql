-- The corporate card's stored rows, all statuses, in time order.
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, estado_transaccion, es_monto_inusual
FROM txn_history
WHERE id_cliente = 'C-00000000'
ORDER BY fecha_hora, id_transaccion
