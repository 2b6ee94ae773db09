SELECT concat_ws(':', topic, "partition", "offset") AS _id,
       transactionId, productId, productName, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, revenue
FROM parsed_messages
