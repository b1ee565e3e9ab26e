"""Fixed schemas of the chain's tables.

Reading with a fixed schema keeps jobs independent of inference and lets the
Parquet reader prune columns and push filters down to the files.
"""

from pyspark.sql import types as T

STORES = T.StructType([
    T.StructField("store_nbr", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

STORE_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.IntegerType()),
])

STORE_SALES_TEST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("onpromotion", T.IntegerType()),
])

STORE_TRANSACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("transactions", T.LongType()),
])

OIL_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dcoilwtico", T.DoubleType()),
])

HOLIDAY_EVENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])

SALES_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "stores": STORES,
    "store_sales": STORE_SALES,
    "store_sales_test": STORE_SALES_TEST,
    "store_transactions": STORE_TRANSACTIONS,
    "oil_prices": OIL_PRICES,
    "holiday_events": HOLIDAY_EVENTS,
    "sales_feed": SALES_FEED,
    "horizon_feed": SALES_FEED,
}
