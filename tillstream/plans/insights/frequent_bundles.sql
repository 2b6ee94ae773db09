WITH RECURSIVE held AS (
    SELECT basket, [productId] AS members, held_in AS baskets, all_baskets
    FROM basket_items
    UNION ALL
    SELECT basket, list_append(members, productId) AS grown,
           count(*) OVER (PARTITION BY grown) AS holding, held.all_baskets
    FROM held JOIN basket_items USING (basket)
    WHERE len(members) < 4 AND productId > members[-1]
    QUALIFY holding >= 3 AND holding * 1000 >= held.all_baskets
)
SELECT DISTINCT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3, members[4] AS product_4,
       len(members)::INTEGER AS bundle_size, baskets, baskets / all_baskets AS support
FROM held
WHERE len(members) > 1
