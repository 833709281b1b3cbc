-- The batch repeats ids already stored, so a strict load is refused whole
-- and the table after the job is the stored table as it was.
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, estado_transaccion, es_monto_inusual
FROM txn_history
