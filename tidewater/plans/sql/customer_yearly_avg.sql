-- Mean order amount per customer and calendar year, six places, halves away from zero.
WITH cents AS (
  SELECT customer_id, CAST(year(purchase_date) AS INTEGER) AS year,
         CAST(sum(amount) * 100 AS HUGEINT) AS c, count(amount) AS n
  FROM report_snapshot WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, year,
       CASE WHEN n > 0 THEN CAST(CAST(sign(c) * ((2 * abs(c) * 1000000 + 100 * n) // (200 * n))
                                  AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) END AS avg_purchase_per_year
FROM cents
