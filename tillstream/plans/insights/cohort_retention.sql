WITH activity AS (
    SELECT customerId, date_trunc('week', sold_at)::DATE AS week,
           min(week) OVER (PARTITION BY customerId) AS cohort_week
    FROM stored_sales
    WHERE customerId IS NOT NULL AND sold_at IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT customerId) AS active_customers,
       cohort_size, active_customers / cohort_size AS retention
FROM (SELECT *, count(DISTINCT customerId) OVER (PARTITION BY cohort_week) AS cohort_size FROM activity)
GROUP BY cohort_week, weeks_since, cohort_size
