SELECT *, productPrice * productQuantity AS revenue
FROM stored_transactions
