SELECT transactionId, transactionDate,
       strftime(transactionDate AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS date_text
FROM pending_transactions
