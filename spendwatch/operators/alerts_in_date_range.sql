-- Spend-jump alerts of rows timed in [2026-06-14, 2026-06-22) UTC, judged
-- against full history; integer cents keep the ratio exact.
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
SELECT id_cliente,
       id_transaccion,
       fecha_hora,
       CAST(monto_anterior AS DECIMAL(12,2)) AS monto_anterior,
       CAST(monto_usd AS DECIMAL(12,2)) AS monto_actual,
       CAST(CAST((200 * cur_cents + prev_cents) // (2 * prev_cents) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS ratio_vs_anterior,
       es_monto_inusual,
       CASE WHEN es_monto_inusual THEN 'ALERTA CRITICA: monto inusual + salto brusco'
            ELSE 'ALERTA: salto brusco detectado' END AS nivel_alerta
FROM cents
WHERE prev_cents > 0 AND cur_cents IS NOT NULL AND cur_cents >= 5 * prev_cents
  AND fecha_hora >= TIMESTAMPTZ '2026-06-14 00:00:00+00'
  AND fecha_hora < TIMESTAMPTZ '2026-06-22 00:00:00+00'
ORDER BY ratio_vs_anterior DESC, fecha_hora, id_transaccion
