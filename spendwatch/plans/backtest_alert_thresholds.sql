-- Alerts, critical alerts and customers for each jump factor and amount limit.
WITH approved AS (
    SELECT *, LAG(monto_usd) OVER (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion) AS monto_anterior
    FROM txn_history
    WHERE estado_transaccion = 'aprobada'
),
thresholds AS (
    SELECT min_ratio, limit_usd
    FROM unnest([2, 3, 4, 5, 6, 8, 10]) AS f(min_ratio), unnest([500, 1000, 1500, 2000, 3000]) AS l(limit_usd)
)
SELECT t.min_ratio,
       t.limit_usd,
       count(a.id_transaccion) AS alerts,
       count(a.id_transaccion) FILTER (a.monto_usd > t.limit_usd AND a.tipo_comercio = 'internacional') AS critical_alerts,
       count(DISTINCT a.id_cliente) AS customers
FROM thresholds t
LEFT JOIN approved a ON a.monto_anterior > 0 AND a.monto_usd >= t.min_ratio * a.monto_anterior
GROUP BY ALL
