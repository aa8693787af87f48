SELECT
    make_date(year(invoice_date), month(invoice_date), 1) AS month_start,
    sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM invoice
WHERE invoice_date BETWEEN '2024-07-01' AND '2025-06-15'
GROUP BY ALL
ORDER BY ALL
