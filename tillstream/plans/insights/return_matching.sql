SELECT refund.transactionId, refund.customerId, refund.productId, purchase.transactionId AS purchase_id,
       purchase.transactionDate AS purchased_at,
       -refund.productQuantity::BIGINT > purchase.productQuantity AS exceeds_purchase
FROM (SELECT * FROM stored_sales WHERE is_latest AND productQuantity < 0) AS refund
LEFT JOIN (SELECT * FROM stored_sales WHERE is_latest AND productQuantity > 0) AS purchase
       ON purchase.customerId = refund.customerId AND purchase.productId = refund.productId
      AND purchase.currency = refund.currency
      AND purchase.sold_at BETWEEN refund.sold_at - INTERVAL 720 HOUR AND refund.sold_at
QUALIFY row_number() OVER (
    PARTITION BY refund.transactionId ORDER BY purchase.sold_at DESC, purchase.transactionId DESC
) = 1
