-- The stored-transactions table's columns, in table order.
SELECT * FROM (VALUES
    (1, 'id_transaccion', 'string', false),
    (2, 'id_cliente', 'string', false),
    (3, 'fecha_hora', 'timestamp', false),
    (4, 'monto_usd', 'decimal(12,2)', true),
    (5, 'tipo_comercio', 'string', true),
    (6, 'estado_transaccion', 'string', true),
    (7, 'es_monto_inusual', 'boolean', false)
) AS t(position, column_name, data_type, nullable)
