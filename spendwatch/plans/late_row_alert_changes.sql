-- Alerts that appear or disappear when the batch's new rows join the history.
WITH new_rows AS (
    SELECT id_transaccion,
           id_cliente,
           CAST(fecha_hora AS VARCHAR)::TIMESTAMPTZ AS fecha_hora,
           CAST(monto_usd AS DECIMAL(12,2)) AS monto_usd,
           tipo_comercio,
           estado_transaccion,
           es_monto_inusual
    FROM clean_batch b
    WHERE NOT EXISTS (SELECT 1 FROM txn_history h WHERE h.id_transaccion = b.id_transaccion)
),
combined AS (
    SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, estado_transaccion, es_monto_inusual
    FROM txn_history
    UNION ALL
    SELECT * FROM new_rows
),
before_alerts AS (
    SELECT id_cliente,
           id_transaccion,
           fecha_hora,
           CAST(monto_anterior AS DECIMAL(12,2)) AS monto_anterior,
           CAST(monto_usd AS DECIMAL(12,2)) AS monto_actual,
           CAST(CAST((200 * cur_cents + prev_cents) // (2 * prev_cents) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS ratio_vs_anterior,
           es_monto_inusual,
           CASE WHEN es_monto_inusual THEN 'ALERTA CRITICA: monto inusual + salto brusco'
                ELSE 'ALERTA: salto brusco detectado' END AS nivel_alerta
    FROM (
        SELECT *,
               CAST(round(monto_usd * 100) AS BIGINT) AS cur_cents,
               CAST(round(monto_anterior * 100) AS BIGINT) AS prev_cents
        FROM (
            SELECT *,
                   LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS monto_anterior
            FROM txn_history
            WHERE estado_transaccion = 'aprobada'
        )
    )
    WHERE prev_cents > 0 AND cur_cents IS NOT NULL AND cur_cents >= 5 * prev_cents
),
after_alerts AS (
    SELECT id_cliente,
           id_transaccion,
           fecha_hora,
           CAST(monto_anterior AS DECIMAL(12,2)) AS monto_anterior,
           CAST(monto_usd AS DECIMAL(12,2)) AS monto_actual,
           CAST(CAST((200 * cur_cents + prev_cents) // (2 * prev_cents) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS ratio_vs_anterior,
           es_monto_inusual,
           CASE WHEN es_monto_inusual THEN 'ALERTA CRITICA: monto inusual + salto brusco'
                ELSE 'ALERTA: salto brusco detectado' END AS nivel_alerta
    FROM (
        SELECT *,
               CAST(round(monto_usd * 100) AS BIGINT) AS cur_cents,
               CAST(round(monto_anterior * 100) AS BIGINT) AS prev_cents
        FROM (
            SELECT *,
                   LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS monto_anterior
            FROM combined
            WHERE estado_transaccion = 'aprobada'
        )
    )
    WHERE prev_cents > 0 AND cur_cents IS NOT NULL AND cur_cents >= 5 * prev_cents
)
(SELECT *, 'added' AS change FROM (SELECT * FROM after_alerts EXCEPT ALL SELECT * FROM before_alerts))
UNION ALL
(SELECT *, 'removed' AS change FROM (SELECT * FROM before_alerts EXCEPT ALL SELECT * FROM after_alerts))
