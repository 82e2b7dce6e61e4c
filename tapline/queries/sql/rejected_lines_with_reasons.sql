SELECT outlet_id, year, month, distributor_id, sku_id, volume_liters, total_bill_value, reasons
FROM judged_rows
WHERE len(reasons) > 0
