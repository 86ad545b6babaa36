-- Order lines' parsed price, quantity and gross line total.
SELECT sales_order_detail_id, TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) AS price, order_qty,
       CAST(TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) * order_qty AS DECIMAL(19,3)) AS line_total
FROM order_lines
