WITH charged_twice AS (
    SELECT _id
    FROM stored_sales
    WHERE is_latest AND productQuantity > 0 AND customerId || productId || currency IS NOT NULL
    QUALIFY sold_at - INTERVAL 60 SECOND <= lag(sold_at) OVER (
        PARTITION BY customerId, productId, currency, productPrice, productQuantity ORDER BY sold_at, transactionId
    )
), classed AS (
    SELECT *, CASE WHEN transactionId IS NOT NULL AND NOT is_latest THEN 'superseded'
                   WHEN _id IN (SELECT _id FROM charged_twice) THEN 'twice' ELSE 'real' END AS kind
    FROM stored_sales
    WHERE amount IS NOT NULL
)
SELECT currency, date_trunc('month', sold_at)::DATE AS sale_month, sum(amount)::DOUBLE AS stored_revenue,
       sum(if(kind = 'superseded', amount, 0))::DOUBLE AS superseded,
       sum(if(kind = 'twice', amount, 0))::DOUBLE AS double_charged,
       sum(if(kind = 'real' AND productQuantity < 0, -amount, 0))::DOUBLE AS refunded,
       sum(if(kind = 'real', amount, 0))::DOUBLE AS net_revenue
FROM classed
GROUP BY ALL
