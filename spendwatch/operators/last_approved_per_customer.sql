-- Each customer's latest approved stored row.
SELECT id_cliente, id_transaccion, fecha_hora, monto_usd
FROM (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY id_cliente ORDER BY fecha_hora DESC, id_transaccion DESC) AS rn
    FROM txn_history
    WHERE estado_transaccion = 'aprobada'
)
WHERE rn = 1
