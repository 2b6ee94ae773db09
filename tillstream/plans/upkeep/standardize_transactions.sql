WITH squeezed AS (
    SELECT *, [productName, productCategory, productBrand, paymentMethod, currency] AS given,
           list_transform(given, lambda text: nullif(trim(regexp_replace(text, '[ \t\r\n]+', ' ', 'g'), ' '), ''))
               AS texts
    FROM stored_transactions
), recased AS (
    SELECT *, list_append(
                  list_transform(texts[:4], lambda text: nfc_normalize(lower(text))),
                  nfc_normalize(list_aggregate(list_transform(
                      string_split(texts[5], ''),
                      lambda letter: if(regexp_full_match(strip_accents(letter), '[a-z]'), upper(letter), letter)
                  ), 'string_agg', ''))
              ) AS standard
    FROM squeezed
)
SELECT _id, transactionId, productId, standard[1] AS productName, standard[2] AS productCategory, productPrice,
       productQuantity, standard[3] AS productBrand, standard[5] AS currency, customerId, transactionDate,
       standard[4] AS paymentMethod, productPrice * productQuantity AS revenue,
       standard IS DISTINCT FROM given AS changed
FROM recased
