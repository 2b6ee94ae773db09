WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY transactionId) AS copies
    FROM parsed_messages
    WHERE transactionId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY ("timestamp", topic, "partition", "offset") DESC) = 1
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY transactionId) AS copies FROM stored_sales QUALIFY is_latest
), compared AS (
    SELECT transactionId, coalesce(sent.copies, 0) AS messages, coalesce(kept.copies, 0) AS documents,
           concat_ws(
               ',',
               if(sent.productId IS DISTINCT FROM kept.productId, 'productId', NULL),
               if(sent.productName IS DISTINCT FROM kept.productName, 'productName', NULL),
               if(sent.productCategory IS DISTINCT FROM kept.productCategory, 'productCategory', NULL),
               if(sent.productPrice IS DISTINCT FROM kept.productPrice, 'productPrice', NULL),
               if(sent.productQuantity IS DISTINCT FROM kept.productQuantity, 'productQuantity', NULL),
               if(sent.productBrand IS DISTINCT FROM kept.productBrand, 'productBrand', NULL),
               if(sent.currency IS DISTINCT FROM kept.currency, 'currency', NULL),
               if(sent.customerId IS DISTINCT FROM kept.customerId, 'customerId', NULL),
               if(sent.transactionDate IS DISTINCT FROM kept.transactionDate, 'transactionDate', NULL),
               if(sent.paymentMethod IS DISTINCT FROM kept.paymentMethod, 'paymentMethod', NULL)
           ) AS differing
    FROM sent FULL JOIN kept USING (transactionId)
)
SELECT transactionId, messages, documents,
       CASE WHEN documents = 0 THEN 'topic_only' WHEN messages = 0 THEN 'store_only'
            WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
       if(status = 'changed', differing, NULL) AS changed_fields
FROM compared
