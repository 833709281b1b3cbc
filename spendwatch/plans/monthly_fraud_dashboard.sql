-- Monthly figures by merchant type, by month and in total.
WITH previous AS (
    SELECT id_transaccion, monto_usd,
           LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS before
    FROM txn_history
    WHERE estado_transaccion = 'aprobada'
),
marked AS (
    SELECT h.*,
           CAST(date_trunc('month', timezone('UTC', h.fecha_hora)) AS DATE) AS month,
           coalesce(p.before > 0 AND p.monto_usd >= 5 * p.before, false) AS alert
    FROM txn_history h LEFT JOIN previous p USING (id_transaccion)
)
SELECT CASE grouping(month, tipo_comercio) WHEN 0 THEN 'merchant' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       month,
       tipo_comercio,
       count(*) AS transactions,
       count(*) FILTER (WHERE estado_transaccion = 'aprobada') AS approved,
       count(*) FILTER (WHERE estado_transaccion = 'rechazada') AS rejected,
       count(*) FILTER (WHERE estado_transaccion = 'pendiente') AS pending,
       CAST(coalesce(sum(monto_usd) FILTER (WHERE estado_transaccion = 'aprobada'), 0) AS DECIMAL(22,2)) AS approved_usd,
       count(*) FILTER (WHERE es_monto_inusual) AS unusual,
       count(*) FILTER (WHERE alert) AS alerts,
       count(*) FILTER (WHERE alert AND es_monto_inusual) AS critical_alerts,
       count(DISTINCT id_cliente) AS customers,
       count(DISTINCT id_cliente) FILTER (WHERE alert) AS alerted_customers
FROM marked
GROUP BY GROUPING SETS ((month, tipo_comercio), (month), ())
