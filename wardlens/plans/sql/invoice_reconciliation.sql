WITH compared AS (
    SELECT
        coalesce(invoice.invoice_id, invoice_line.invoice_id) AS id,
        total_amount,
        count(invoice.invoice_id) > 0 AS issued,
        count(invoice_line_id) AS line_count,
        count(quantity * unit_price::DECIMAL(22, 2)) AS priced_lines,
        coalesce(sum(quantity * unit_price::DECIMAL(22, 2)), 0)::DECIMAL(22, 2) AS lines_total
    FROM invoice
    FULL JOIN invoice_line ON invoice.invoice_id = invoice_line.invoice_id
    GROUP BY id, total_amount
)
SELECT
    id AS invoice_id,
    total_amount,
    line_count,
    lines_total,
    (total_amount - lines_total)::DECIMAL(22, 2) AS difference,
    CASE
        WHEN NOT issued THEN 'no_invoice'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN total_amount IS NULL OR priced_lines < line_count THEN 'incomplete'
        WHEN total_amount <> lines_total THEN 'mismatch'
    END AS finding
FROM compared
WHERE id IS NOT NULL AND finding IS NOT NULL
