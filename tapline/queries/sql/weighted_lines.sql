-- The clean lines with the weight of their year.
SELECT *, CASE year WHEN 2023 THEN 0.1e0 WHEN 2024 THEN 0.35e0 WHEN 2025 THEN 0.55e0
                    ELSE 0.2e0 END AS weight
FROM silver_transactions
