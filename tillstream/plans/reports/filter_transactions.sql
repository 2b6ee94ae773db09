SELECT *, productPrice * productQuantity AS revenue
FROM stored_transactions
WHERE transactionDate >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND transactionDate < TIMESTAMPTZ '2024-05-01 00:00:00+00'
  AND currency = 'USD' AND productCategory IN ('electronic', 'home') AND paymentMethod IN ('credit_card', 'debit_card')
