-- Feed files whose header lacks required columns, listed in declared order.
WITH need AS (
    SELECT file_name,
           list_filter(['id_transaccion', 'id_cliente', 'fecha_hora', 'monto_usd', 'tipo_comercio', 'estado_transaccion'],
                       lambda c: NOT list_contains(string_split(header, ','), c)) AS missing
    FROM feed_files
)
SELECT file_name, missing FROM need WHERE len(missing) > 0
