-- Raw order headers without their free-text fields.
SELECT * EXCLUDE (purchase_order_number, comment) FROM order_headers
