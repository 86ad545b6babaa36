-- Fact lines whose order date is a calendar day, with year and month.
SELECT order_id, order_line_id, line_total, year, month_name, month FROM counted
