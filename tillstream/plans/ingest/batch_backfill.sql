SELECT topic, "partition", "offset", ("timestamp" AT TIME ZONE 'UTC')::DATE AS publish_day,
       transactionId, productId, productName, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, revenue
FROM parsed_messages
WHERE publish_day BETWEEN DATE '2024-07-02' AND DATE '2024-07-05'
