WITH daily AS (
    SELECT currency, sold_at::DATE AS day, sum(amount) AS amount
    FROM stored_sales
    WHERE amount IS NOT NULL AND currency IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT DISTINCT unnest(generate_series(date_trunc('month', day), last_day(day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM daily
)
SELECT currency, sale_day,
       sum(if(day = sale_day, amount, 0))::DOUBLE AS day_revenue,
       sum(if(day <= sale_day, amount, 0))::DOUBLE AS running_revenue,
       sum(if(day BETWEEN sale_day - 6 AND sale_day, amount, 0))::DOUBLE / 7 AS mean_7_days
FROM (SELECT *, unnest((SELECT list(sale_day) FROM calendar)) AS sale_day FROM daily)
GROUP BY ALL
