SELECT topic, "partition", "offset",
       transactionId, productId, productName, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, revenue
FROM parsed_messages
LEFT JOIN (
    SELECT topic, "partition", arg_max(end_offset, batch_id) AS resume_at
    FROM checkpoint_offsets WHERE committed_at IS NOT NULL GROUP BY ALL
) USING (topic, "partition")
WHERE resume_at IS NULL OR "offset" >= resume_at
