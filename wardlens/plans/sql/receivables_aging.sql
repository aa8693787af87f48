WITH bill AS (
    SELECT
        (SELECT primary_insurance FROM patient WHERE patient_id = invoice.patient_id) AS primary_insurance,
        DATE '2025-06-15' - invoice_date AS age,
        total_amount - coalesce(paid_amount, 0) AS due
    FROM invoice
)
SELECT
    primary_insurance,
    coalesce(
        ['0-30', '31-60', '61-90', '91+'][1 + (age > 30)::INT + (age > 60)::INT + (age > 90)::INT], 'undated'
    ) AS age_band,
    count(*) AS invoices,
    sum(due)::DECIMAL(22, 2) AS total_due
FROM bill
WHERE due > 0
GROUP BY ALL
