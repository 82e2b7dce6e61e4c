SELECT * EXCLUDE (received_at, copy, reasons) FROM judged_rows WHERE copy > 1
