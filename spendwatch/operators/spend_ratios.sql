-- Each approved row's amount over its previous approved amount, rounded to
-- cents half away from zero, in integer cents; NULL on a zero or missing previous.
WITH prev AS (
    SELECT id_cliente,
           id_transaccion,
           fecha_hora,
           monto_usd,
           LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS monto_anterior
    FROM txn_history
    WHERE estado_transaccion = 'aprobada'
),
cents AS (
    SELECT *,
           CAST(round(monto_usd * 100) AS BIGINT) AS cur_cents,
           CAST(round(monto_anterior * 100) AS BIGINT) AS prev_cents
    FROM prev
)
SELECT id_cliente, id_transaccion, fecha_hora, monto_usd, monto_anterior,
       CASE WHEN prev_cents > 0 AND cur_cents IS NOT NULL
            THEN CAST(CAST((200 * cur_cents + prev_cents) // (2 * prev_cents) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
       END AS ratio_vs_anterior
FROM cents
