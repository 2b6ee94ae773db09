WITH visits AS (
    SELECT DISTINCT customerId, sold_at::DATE AS day, min(day) OVER (PARTITION BY customerId) AS first_day
    FROM stored_sales
    WHERE customerId IS NOT NULL AND sold_at IS NOT NULL
)
SELECT sale_day, count(DISTINCT customerId) FILTER (day = sale_day) AS active_1_day,
       count(DISTINCT customerId) FILTER (day > sale_day - 7) AS active_7_days,
       count(DISTINCT customerId) AS active_28_days,
       count(DISTINCT customerId) FILTER (first_day = sale_day) AS new_customers
FROM (SELECT DISTINCT day AS sale_day FROM visits) JOIN visits ON day BETWEEN sale_day - 27 AND sale_day
GROUP BY sale_day
