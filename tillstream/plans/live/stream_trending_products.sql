WITH windowed AS (
    SELECT productId, productQuantity,
           (time_bucket(INTERVAL 6 HOUR, sold_at) - to_hours(unnest([0, 6, 12, 18]))) AT TIME ZONE 'UTC' AS window_start
    FROM parsed_messages
    WHERE productId IS NOT NULL AND sold_at IS NOT NULL AND productQuantity > 0
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY sum(productQuantity) DESC, productId)::INTEGER
           AS units_rank,
       productId, sum(productQuantity)::BIGINT AS units
FROM windowed
GROUP BY window_start, productId
QUALIFY units_rank <= 5
