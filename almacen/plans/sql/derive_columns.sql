-- Raw order lines with the parsed price and gross line total appended.
SELECT *, TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) AS parsed_unit_price,
       CAST(TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) * order_qty AS DECIMAL(19,3)) AS line_total
FROM order_lines
