"""Schema definitions for the landing, raw and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dailybars.market import BAR_VALUES, CANDLE_VALUES

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_FIELDS = dict.fromkeys(BAR_VALUES, DOUBLE)
CANDLE_FIELDS = dict.fromkeys(CANDLE_VALUES, DOUBLE)
_BATCH_ROW_FIELDS = {
    "batch_id": BIGINT,
    "row_no": INT,
    "fetched_at": TIME,
    "date": STRING,
    "symbol": STRING,
}

CANDLE_PAYLOADS = schema(
    response_id=BIGINT,
    fetched_at=TIME,
    product_id=STRING,
    granularity=INT,
    http_status=INT,
    payload=STRING,
)
QUOTE_FRAMES = schema(
    download_id=BIGINT,
    row_no=INT,
    fetched_at=TIME,
    quote_time=TIME,
    cells=ArrayType(schema(field=STRING, ticker=STRING, value=DOUBLE)),
)

RAW_PRICES = schema(**_BATCH_ROW_FIELDS, **BAR_FIELDS, source=STRING)
RAW_CANDLES = schema(**_BATCH_ROW_FIELDS, **CANDLE_FIELDS, source=STRING)
RAW_MACRO = schema(
    **_BATCH_ROW_FIELDS, metric=STRING, value=DOUBLE, source=STRING, asset_type=STRING
)

DIM_ASSET = schema(symbol=STRING, asset_type=STRING, source=STRING)
FACT_PRICES = schema(
    date=DATE, symbol=STRING, **BAR_FIELDS, currency=STRING, source=STRING
)
FACT_MACRO = schema(date=DATE, metric=STRING, value=DOUBLE, source=STRING)

FEED_TABLES = {
    "candle_payloads": CANDLE_PAYLOADS,
    "etf_frames": QUOTE_FRAMES,
    "macro_frames": QUOTE_FRAMES,
    "raw_prices": RAW_PRICES,
    "raw_candles": RAW_CANDLES,
    "raw_macro": RAW_MACRO,
}
