-- Batch rows whose id is not yet stored; a NULL id counts as not stored.
SELECT b.*
FROM clean_batch b
WHERE NOT EXISTS (SELECT 1 FROM txn_history h WHERE h.id_transaccion = b.id_transaccion)
