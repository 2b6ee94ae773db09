WITH ranked AS (
    SELECT currency, productId, sum(amount) AS total, row_number() OVER best_first AS revenue_rank,
           sum(sum(amount)) OVER best_first AS so_far, sum(sum(amount)) OVER (PARTITION BY currency) AS overall
    FROM stored_sales
    WHERE currency IS NOT NULL AND productId IS NOT NULL
    GROUP BY currency, productId
    HAVING total > 0
    WINDOW best_first AS (PARTITION BY currency ORDER BY sum(amount) DESC, productId)
)
SELECT currency, productId, total::DOUBLE AS total_revenue, revenue_rank,
       (so_far * 100)::DOUBLE / (overall * 100)::DOUBLE AS cumulative_share,
       CASE WHEN so_far - total < overall * 0.8 THEN 'A' WHEN so_far - total < overall * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
