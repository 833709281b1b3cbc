-- Approved rows at least five times their previous approved amount, before
-- labelling and sorting; integer cents keep the test exact.
WITH approved AS (
    SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, es_monto_inusual
    FROM txn_history
    WHERE estado_transaccion = 'aprobada'
),
with_previous AS (
    SELECT *,
           LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS monto_anterior
    FROM approved
),
cents AS (
    SELECT *,
           CAST(round(monto_usd * 100) AS BIGINT) AS cur_cents,
           CAST(round(monto_anterior * 100) AS BIGINT) AS prev_cents
    FROM with_previous
)
SELECT id_transaccion,
       id_cliente,
       fecha_hora,
       CAST(monto_usd AS DECIMAL(12,2)) AS monto_actual,
       CAST(monto_anterior AS DECIMAL(12,2)) AS monto_anterior,
       CAST(CAST((200 * cur_cents + prev_cents) // (2 * prev_cents) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS ratio_vs_anterior,
       es_monto_inusual
FROM cents
WHERE prev_cents > 0 AND cur_cents IS NOT NULL AND cur_cents >= 5 * prev_cents
