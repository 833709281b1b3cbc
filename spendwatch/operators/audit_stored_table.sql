-- Every break of the stored table's own rules.
SELECT id_transaccion, 'unique_key' AS rule FROM txn_history GROUP BY id_transaccion HAVING count(*) > 1
UNION ALL
SELECT id_transaccion, 'not_null' FROM txn_history
WHERE id_transaccion IS NULL OR id_cliente IS NULL OR fecha_hora IS NULL OR es_monto_inusual IS NULL
UNION ALL
SELECT id_transaccion, 'amount_range' FROM txn_history WHERE monto_usd < 0
UNION ALL
SELECT id_transaccion, 'merchant_domain' FROM txn_history
WHERE tipo_comercio IS NOT NULL AND tipo_comercio NOT IN ('nacional', 'internacional')
UNION ALL
SELECT id_transaccion, 'status_domain' FROM txn_history
WHERE estado_transaccion IS NOT NULL AND estado_transaccion NOT IN ('aprobada', 'rechazada', 'pendiente')
