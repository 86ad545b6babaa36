-- Order lines' decimal-comma price text beside the decimal it reads as.
SELECT sales_order_detail_id, unit_price, TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) AS price FROM order_lines
