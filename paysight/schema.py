"""Column names and declared schemas of the transaction tables."""

from pyspark.sql import types as T

TXN_ID = "TransactionId"
CUSTOMER = "CustomerId"
ACCOUNT = "AccountId"
SUBSCRIPTION = "SubscriptionId"
AMOUNT = "Amount"
VALUE = "Value"
START_TIME = "TransactionStartTime"
FRAUD = "FraudResult"
INGESTED = "ingested_at"
CATEGORY = "ProductCategory"
CHANNEL = "ChannelId"
PROVIDER = "ProviderId"
PRODUCT = "ProductId"
PRICING = "PricingStrategy"
CURRENCY = "CurrencyCode"
COUNTRY = "CountryCode"

# The 16 transaction fields of the data dictionary, in delivery order.
TRANSACTION_FIELDS = [
    "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
    "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory",
    "ChannelId", "Amount", "Value", "TransactionStartTime", "PricingStrategy",
    "FraudResult",
]

_TYPES = {
    "CountryCode": T.LongType(),
    "Amount": T.DoubleType(),
    "Value": T.DoubleType(),
    "FraudResult": T.LongType(),
}

# Raw transactions as delivered: times and pricing class still text.
RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in TRANSACTION_FIELDS]
)

PAYMENTS_SCHEMA = T.StructType(
    RAW_TRANSACTION_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType(), True)]
)

# The new-period table carries no fraud label.
RECENT_SCHEMA = T.StructType([f for f in PAYMENTS_SCHEMA.fields if f.name != FRAUD])

# Numeric columns of the transaction table used by the profiling reports.
NUMERIC_COLUMNS = ["CountryCode", "Amount", "Value", "FraudResult"]

# Categorical fields whose per-customer mode is one-hot encoded.
ENCODED_FIELDS = ["ProductCategory", "ChannelId", "ProviderId"]
