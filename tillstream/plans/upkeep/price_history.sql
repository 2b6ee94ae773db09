WITH daily AS (
    SELECT productId, currency, sold_at::DATE AS day, price
    FROM stored_sales
    WHERE productPrice > 0 AND price IS NOT NULL
      AND productId IS NOT NULL AND currency IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY productId, currency, day, price
    QUALIFY row_number() OVER (PARTITION BY productId, currency, day ORDER BY count(*) DESC, price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY productId, currency ORDER BY day)
              - row_number() OVER (PARTITION BY productId, currency, price ORDER BY day) AS run
    FROM daily
)
SELECT productId, currency, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY productId, currency ORDER BY min(day)) AS valid_to,
       price::DOUBLE AS price, count(*) AS selling_days
FROM runs
GROUP BY productId, currency, runs.price, run
