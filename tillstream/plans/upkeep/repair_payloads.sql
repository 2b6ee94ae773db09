WITH fields AS (
    SELECT unnest(['transactionId', 'productId', 'productName', 'productCategory', 'productPrice', 'productQuantity',
                   'productBrand', 'currency', 'customerId', 'transactionDate', 'paymentMethod']) AS field
), chosen AS (
    SELECT *,
           CASE WHEN json_type = 'string' AND regexp_full_match(text, '-?[0-9]+([.,][0-9]{1,2})?')
                THEN replace(text, ',', '.')::DOUBLE ELSE as_price END AS lenient_price,
           CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS INTEGER)
                WHEN json_type = 'number' AND as_price = floor(as_price) THEN try_cast(as_price AS INTEGER)
                END AS lenient_quantity
    FROM payload_members JOIN fields ON lower(name) = lower(field) AND strlen(name) = length(name)
    QUALIFY row_number() OVER (
        PARTITION BY topic, "partition", "offset", field ORDER BY name = field AND counts DESC, place
    ) = 1
), lenient AS (
    SELECT topic, "partition", "offset",
           max(text) FILTER (field = 'transactionId') AS transactionId,
           max(text) FILTER (field = 'productId') AS productId,
           max(text) FILTER (field = 'productName') AS productName,
           max(text) FILTER (field = 'productCategory') AS productCategory,
           max(lenient_price) FILTER (field = 'productPrice') AS productPrice,
           max(lenient_quantity) FILTER (field = 'productQuantity') AS productQuantity,
           max(text) FILTER (field = 'productBrand') AS productBrand,
           max(text) FILTER (field = 'currency') AS currency,
           max(text) FILTER (field = 'customerId') AS customerId,
           max(as_time) FILTER (field = 'transactionDate') AS transactionDate,
           max(text) FILTER (field = 'paymentMethod') AS paymentMethod
    FROM chosen
    GROUP BY ALL
)
SELECT lenient.*, lenient.productPrice * lenient.productQuantity AS revenue,
       list_sum([
           plain.transactionId IS NULL AND lenient.transactionId IS NOT NULL,
           plain.productId IS NULL AND lenient.productId IS NOT NULL,
           plain.productName IS NULL AND lenient.productName IS NOT NULL,
           plain.productCategory IS NULL AND lenient.productCategory IS NOT NULL,
           plain.productPrice IS NULL AND lenient.productPrice IS NOT NULL,
           plain.productQuantity IS NULL AND lenient.productQuantity IS NOT NULL,
           plain.productBrand IS NULL AND lenient.productBrand IS NOT NULL,
           plain.currency IS NULL AND lenient.currency IS NOT NULL,
           plain.customerId IS NULL AND lenient.customerId IS NOT NULL,
           plain.transactionDate IS NULL AND lenient.transactionDate IS NOT NULL,
           plain.paymentMethod IS NULL AND lenient.paymentMethod IS NOT NULL
       ])::INTEGER AS repaired_fields
FROM lenient JOIN parsed_messages AS plain USING (topic, "partition", "offset")
WHERE repaired_fields > 0
