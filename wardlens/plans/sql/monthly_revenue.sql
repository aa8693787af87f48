SELECT
    month(invoice_date)::INT AS month_num,
    rpad(lower(monthname(invoice_date)), 9, ' ') AS "month",
    sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM invoice
WHERE invoice_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
