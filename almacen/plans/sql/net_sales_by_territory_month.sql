-- Monthly revenue by territory, gross and net of the carried discount.
SELECT territory_id, year, month,
       CAST(sum(line_total) AS DECIMAL(38,3)) AS gross_revenue,
       CAST(round(sum(line_total * (1 - coalesce(TRY_CAST(trim(replace(unit_discount, ',', '.')) AS DECIMAL(8,3)), 0))), 3) AS DECIMAL(38,3)) AS net_revenue
FROM counted GROUP BY territory_id, year, month
