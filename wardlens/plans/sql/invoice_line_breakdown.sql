SELECT *, (quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS line_total
FROM invoice_line
WHERE invoice_id = 123
