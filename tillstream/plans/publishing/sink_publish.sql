SELECT 'financialtransactions' AS topic, transactionId AS message_key, *
FROM pending_transactions
