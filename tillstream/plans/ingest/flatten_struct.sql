SELECT transactionId, productId, productName, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod
FROM parsed_messages
