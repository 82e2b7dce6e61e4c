SELECT coalesce(region, 'ALL') AS province, coalesce(distributor, 'ALL') AS distributor_id,
       count(*) AS n_outlets, sum(potential) AS total_potential, median(potential)
           AS median_potential
FROM (
    SELECT coalesce(province, 'Unmapped') AS region, distributor_id AS distributor,
           maximum_monthly_liters AS potential
    FROM peer_benchmark
    JOIN outlet_seasonality USING (outlet_id)
    LEFT JOIN provinces USING (distributor_id)
)
GROUP BY ROLLUP (region, distributor)
HAVING count(*) > 0
