SELECT year(utc)::INTEGER AS year, month(utc)::INTEGER AS month, count(*) AS holiday_count
FROM (
    SELECT make_timestamp(epoch_us(try_cast(holiday_date AS TIMESTAMPTZ))) AS utc
    FROM holiday_calendar
    WHERE regexp_full_match(holiday_date,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
)
WHERE utc IS NOT NULL
GROUP BY ALL
