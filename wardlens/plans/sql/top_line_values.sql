SELECT item_desc, ${_mean_of_cents} AS avg_value
FROM (SELECT item_desc, quantity * (unit_price * 100)::HUGEINT AS cents FROM invoice_line)
GROUP BY item_desc
ORDER BY avg_value DESC NULLS LAST, item_desc NULLS LAST
LIMIT 10
