WITH monthly AS (
    SELECT currency, productId, date_trunc('month', sold_at)::DATE AS sale_month, sum(amount) AS total,
           sum(productQuantity) AS units, total::DOUBLE / units AS mean_price
    FROM stored_sales
    WHERE productQuantity > 0 AND amount IS NOT NULL AND currency IS NOT NULL AND productId IS NOT NULL
          AND sold_at IS NOT NULL
    GROUP BY 1, 2, 3
), shifted AS (
    SELECT currency, productId, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, total AS previous,
           units AS previous_units, mean_price AS previous_price
    FROM monthly
)
SELECT currency, sale_month, sum(previous)::DOUBLE AS previous_revenue,
       coalesce(fsum((mean_price - previous_price) * units), 0) AS price_effect,
       coalesce(fsum((units - previous_units) * previous_price), 0) AS volume_effect,
       coalesce(sum(total) FILTER (previous IS NULL), 0)::DOUBLE AS gained_revenue,
       coalesce(sum(previous) FILTER (total IS NULL), 0)::DOUBLE AS lost_revenue,
       sum(total)::DOUBLE AS total_revenue
FROM monthly FULL JOIN shifted USING (currency, productId, sale_month)
GROUP BY ALL
HAVING count(total) > 0 AND count(previous) > 0
