SELECT *, CASE WHEN unit_price < q1 THEN 'low' ELSE 'high' END AS side
FROM (
    SELECT *, total_bill_value / volume_liters AS unit_price,
           quantile_cont(total_bill_value / volume_liters, 0.25) OVER alike AS q1,
           quantile_cont(total_bill_value / volume_liters, 0.75) OVER alike AS q3
    FROM silver_transactions
    WINDOW alike AS (PARTITION BY sku_id, year)
)
WHERE unit_price < q1 - 1.5e0 * (q3 - q1) OR unit_price > q3 + 1.5e0 * (q3 - q1)
