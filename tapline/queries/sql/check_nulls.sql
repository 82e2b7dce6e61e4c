SELECT * EXCLUDE (copy, reasons) FROM judged_rows
    WHERE list_contains(reasons, 'null_mandatory_field')
