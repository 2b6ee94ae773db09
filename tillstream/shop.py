"""Expected values for sale fields, also used to sample synthetic sales."""

PRODUCT_IDS = ("product1", "product2", "product3", "product4", "product5", "product6")
PRODUCT_NAMES = ("laptop", "mobile", "tablet", "watch", "headphone", "speaker")
CATEGORIES = ("electronic", "fashion", "grocery", "home", "beauty", "sports")
BRANDS = ("apple", "samsung", "oneplus", "mi", "boat", "sony")
CURRENCIES = ("USD", "GBP")
PAYMENT_METHODS = ("credit_card", "debit_card", "online_transfer")
PRICE_RANGE = (10, 1000)
QUANTITY_RANGE = (1, 10)

# Accounts shared by many customers, making them hot keys with a large share of all sales.
SHARED_ACCOUNTS = ("guest_checkout",)
