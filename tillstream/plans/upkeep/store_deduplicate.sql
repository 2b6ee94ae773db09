SELECT *, productPrice * productQuantity AS revenue,
       if(transactionId IS NULL, 1, count(*) OVER (PARTITION BY transactionId)) AS copies
FROM stored_transactions
QUALIFY transactionId IS NULL OR _id = max(_id) OVER (PARTITION BY transactionId)
