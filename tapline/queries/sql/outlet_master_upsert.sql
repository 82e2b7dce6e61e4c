WITH winners AS (
    SELECT outlet_id, sizes.tidy AS outlet_size, coalesce(coolers, 0) AS cooler_count,
           types.proper_type AS outlet_type,
           if(outlet_id IN (SELECT outlet_id FROM silver_outlets), 'updated', 'inserted')
               AS change_type,
           correction_id
    FROM outlet_corrections edit
    JOIN tidy_labels sizes ON sizes.raw = edit.outlet_size
    JOIN tidy_labels types ON types.raw = edit.outlet_type
    LEFT JOIN cooler_numbers c ON c.raw = edit.cooler_count
    WHERE regexp_matches(outlet_id, '^OUT_[0-9]{5}')
    QUALIFY row_number() OVER (
        PARTITION BY outlet_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM silver_outlets ANTI JOIN winners USING (outlet_id)
