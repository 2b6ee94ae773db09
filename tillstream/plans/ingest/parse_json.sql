SELECT topic, "partition", "offset",
       transactionId, productId, productName, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, defect
FROM parsed_messages
