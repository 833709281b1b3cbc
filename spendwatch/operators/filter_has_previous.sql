-- Approved rows whose customer's previous approved amount is present.
SELECT * FROM (
    SELECT id_cliente,
           id_transaccion,
           fecha_hora,
           monto_usd,
           LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS monto_anterior
    FROM txn_history
    WHERE estado_transaccion = 'aprobada'
)
WHERE monto_anterior IS NOT NULL
