WITH monthly AS (
    SELECT currency, productCategory, date_trunc('month', sold_at)::DATE AS sale_month, sum(amount) AS total
    FROM stored_sales
    WHERE amount IS NOT NULL AND currency IS NOT NULL AND productCategory IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT currency, productCategory, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, total AS previous
    FROM monthly
)
SELECT currency, productCategory, sale_month, total::DOUBLE AS total_revenue, previous::DOUBLE AS previous_revenue,
       CASE WHEN previous > 0 THEN ((total - previous) * 100)::DOUBLE / (previous * 100)::DOUBLE END AS growth,
       rank() OVER (PARTITION BY currency, sale_month ORDER BY total DESC)::INTEGER AS month_rank
FROM monthly LEFT JOIN shifted USING (currency, productCategory, sale_month)
