"""Declared schemas of the stored tables and model datasets."""

from pyspark.sql import types as T

DECIMAL = T.DecimalType(18, 6)
WEEKLY_DECIMAL = T.DecimalType(28, 6)

STAGING = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("inv_num", T.StringType()),
    T.StructField("invoice_date_raw", T.StringType()),
    T.StructField("sku_id_raw", T.StringType()),
    T.StructField("description_raw", T.StringType()),
    T.StructField("brand_raw", T.StringType()),
    T.StructField("qty_raw", DECIMAL),
    T.StructField("reg_unit_raw", DECIMAL),
    T.StructField("net_unit_raw", DECIMAL),
    T.StructField("inserted_at", T.TimestampType()),
])

LINE_ITEMS = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("invoice_num", T.StringType(), False),
    T.StructField("invoice_date", T.DateType(), False),
    T.StructField("sku_id", T.StringType(), False),
    T.StructField("description", T.StringType()),
    T.StructField("units", DECIMAL, False),
    T.StructField("reg_unit_price", DECIMAL),
    T.StructField("net_unit_price", DECIMAL),
    T.StructField("discount_pct", T.IntegerType(), False),
    T.StructField("promo_flag", T.IntegerType(), False),
])

WEEKLY = T.StructType([
    T.StructField("week_start", T.DateType(), False),
    T.StructField("sku_id", T.StringType(), False),
    T.StructField("units_week", WEEKLY_DECIMAL, False),
    T.StructField("avg_net_price", T.DoubleType()),
    T.StructField("avg_discount_pct", T.DoubleType()),
    T.StructField("promo_flag_week", T.IntegerType(), False),
])

MODEL_ROWS = T.StructType([
    T.StructField("week_start", T.DateType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("units_week", T.DoubleType()),
    T.StructField("avg_net_price", T.DoubleType()),
    T.StructField("avg_discount_pct", T.DoubleType()),
    T.StructField("promo_flag_week", T.IntegerType()),
    T.StructField("lag_1", T.DoubleType()),
    T.StructField("lag_2", T.DoubleType()),
    T.StructField("lag_4", T.DoubleType()),
    T.StructField("roll_mean_4", T.DoubleType()),
    T.StructField("roll_mean_8", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("weekofyear", T.IntegerType()),
    T.StructField("target_next_week", T.DoubleType()),
])

LINE_ITEM_COLUMNS = [f.name for f in LINE_ITEMS.fields]
WEEKLY_COLUMNS = [f.name for f in WEEKLY.fields]
MODEL_COLUMNS = [f.name for f in MODEL_ROWS.fields]
STAGING_COLUMNS = [f.name for f in STAGING.fields]

# The ten numeric model inputs, in the order the feature vector lists them.
NUMERIC_FEATURES = [
    "lag_1", "lag_2", "lag_4", "roll_mean_4", "roll_mean_8",
    "avg_net_price", "avg_discount_pct", "promo_flag_week", "month", "weekofyear",
]
