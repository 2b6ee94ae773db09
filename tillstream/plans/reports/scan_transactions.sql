SELECT *, productPrice * productQuantity AS revenue,
       date_trunc('month', transactionDate AT TIME ZONE 'UTC')::DATE AS sale_month
FROM stored_transactions
