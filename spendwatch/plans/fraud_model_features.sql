-- Each approved transaction with its customer's spending before it.
WITH approved AS (
    SELECT *,
           row_number() OVER past - 1 AS approved_before,
           lag(fecha_hora) OVER past AS last_time,
           lag(monto_usd) OVER past AS monto_anterior,
           sum(monto_usd) OVER earlier AS usd_before,
           count(monto_usd) OVER earlier AS paid_before,
           max(monto_usd) OVER earlier AS max_before,
           count(*) FILTER (tipo_comercio = 'internacional') OVER earlier AS abroad_before
    FROM txn_history
    WHERE estado_transaccion = 'aprobada'
    WINDOW past AS (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion),
           earlier AS (PARTITION BY id_cliente ORDER BY fecha_hora, id_transaccion ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
recent AS (
    SELECT a.id_transaccion,
           count(b.id_transaccion) FILTER (b.fecha_hora > a.fecha_hora - INTERVAL 24 HOUR) AS count_24h,
           coalesce(sum(b.monto_usd) FILTER (b.fecha_hora > a.fecha_hora - INTERVAL 24 HOUR), 0) AS usd_24h,
           count(b.id_transaccion) AS count_30d,
           coalesce(sum(b.monto_usd), 0) AS usd_30d
    FROM approved a
    LEFT JOIN approved b
           ON a.id_cliente = b.id_cliente
          AND b.approved_before < a.approved_before
          AND b.fecha_hora > a.fecha_hora - INTERVAL 720 HOUR
    GROUP BY a.id_transaccion
)
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, es_monto_inusual,
       approved_before,
       CAST(floor((epoch_us(fecha_hora) - epoch_us(last_time)) / 1000000) AS BIGINT) AS seconds_since_last,
       monto_anterior,
       CAST(usd_before AS DOUBLE) / nullif(paid_before, 0) AS mean_before,
       max_before,
       count_24h, usd_24h, count_30d, usd_30d,
       coalesce(tipo_comercio = 'internacional', false) AND abroad_before = 0 AS first_international,
       coalesce(monto_anterior > 0 AND monto_usd >= 5 * monto_anterior, false) AS alert
FROM approved
JOIN recent USING (id_transaccion)
