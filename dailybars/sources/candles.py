"""Landed exchange responses: JSON arrays of `[time, low, high, open, close, volume]`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.functions.dates import Bound, epoch_within, utc_date
from dailybars.market import CANDLE_VALUES, EXCHANGE_SOURCE
from dailybars.operators.merge import newest

# Payload field order after the timestamp. Note that low and high come before open.
PAYLOAD_VALUES = ("low", "high", "open", "close", "volume")

CANDLE_KEY = ("product_id", "granularity", "epoch_seconds")
CANDLE_ORDER = ("response_id", "candle_no")

# From this magnitude on, a double cannot represent every integer exactly.
_EXACT_INTEGER_LIMIT = 2.0**53

# `from_json` alone accepts trailing text, a quoted "NaN" and candles of any length, so validate the
# structure first. Possessive quantifiers keep matching linear and avoid stack overflows.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"-?+[0-9][0-9.eE+-]*+"
_CANDLE_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}{_NUMBER_PATTERN}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?:{_NUMBER_PATTERN}|null){_WHITESPACE_PATTERN}){{5}}+\]{_WHITESPACE_PATTERN}"
_CANDLE_ARRAY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_CANDLE_PATTERN}(?:,{_CANDLE_PATTERN})*+\]{_WHITESPACE_PATTERN}\z"
_TIME_PATTERN = rf"\[{_WHITESPACE_PATTERN}({_NUMBER_PATTERN})"
_EMPTY_ARRAY_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"
)


def has_failed() -> Column:
    """Check whether the request timed out or returned an HTTP error status, regardless of the response body."""
    return F.coalesce(F.col("http_status") >= 400, F.lit(True))


def decode(
    responses_df: DataFrame, start: Bound = None, end: Bound = None
) -> DataFrame:
    """Parse each payload and classify the response.

    `outcome` is 'failed', 'empty', 'malformed' or 'ok'. For 'ok' responses, `candles` holds the candles in the
    UTC range [`start`, `end`); otherwise it is null. A single invalid candle rejects the entire response.
    """
    payload = F.col("payload")
    parsed = F.when(
        ~has_failed() & payload.rlike(_CANDLE_ARRAY_PATTERN),
        F.from_json(payload, "array<array<double>>"),
    )
    # A single-element array binds each value to a lambda variable, so Catalyst cannot inline a second parse.
    structs = F.transform(F.array(parsed), _to_candle_structs)
    valid = F.get(
        F.filter(
            structs,
            lambda rows: F.forall(
                rows, lambda candle: candle.epoch_seconds.isNotNull()
            ),
        ),
        0,
    )
    in_range = F.filter(
        valid, lambda candle: epoch_within(candle.epoch_seconds, start, end)
    )
    outcome = (
        F.when(has_failed(), "failed")
        .when(F.isnotnull("candles"), "ok")
        .when(payload.rlike(_EMPTY_ARRAY_PATTERN), "empty")
        .otherwise("malformed")
    )
    return responses_df.withColumn("candles", in_range).withColumn("outcome", outcome)


def deduplicate_responses(decoded_df: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`, dropping the payload first to avoid shuffling it."""
    return decoded_df.drop("payload", "fetched_at").dropDuplicates(["response_id"])


def rejected_responses(decoded_df: DataFrame) -> DataFrame:
    """Return failed, empty and malformed responses, with `outcome` renamed to `reason`."""
    return (
        decoded_df.filter(F.isnull("candles"))
        .drop("candles")
        .withColumnRenamed("outcome", "reason")
    )


def explode_candles(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded responses into one row per candle."""
    exploded_df = decoded_df.select(
        "response_id", "product_id", "granularity", F.inline_outer("candles")
    )
    columns = (*CANDLE_ORDER, *CANDLE_KEY, *PAYLOAD_VALUES)
    return exploded_df.filter(F.isnotnull("epoch_seconds")).select(*columns)


def latest_candles(decoded_df: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each candle, so complete candles supersede partial ones."""
    return newest(explode_candles(decoded_df), CANDLE_KEY, CANDLE_ORDER)


def has_valid_date() -> Column:
    """Check whether a candle's timestamp is in the supported date range. A value in microseconds is not."""
    return utc_date("epoch_seconds").isNotNull()


def normalize_candles(
    candles_df: DataFrame, passthrough_cols: Sequence[str] = CANDLE_ORDER
) -> DataFrame:
    """Convert candles with a valid UTC date to price rows, using the product as `symbol`. Does not deduplicate."""
    return candles_df.filter(has_valid_date()).select(
        *passthrough_cols,
        utc_date("epoch_seconds").alias("date"),
        F.col("product_id").alias("symbol"),
        *CANDLE_VALUES,
        F.lit(EXCHANGE_SOURCE).alias("source"),
    )


def _to_candle_structs(rows: Column) -> Column:
    """Convert parsed candle arrays to structs.

    Timestamps that are not exact BIGINT values become null. Those too large for double precision
    are reparsed from the payload text.
    """

    def to_struct(row: Column, position: Column) -> Column:
        values = (row[i].alias(name) for i, name in enumerate(PAYLOAD_VALUES, start=1))
        return F.struct(
            position.alias("candle_no"),
            _to_exact_bigint(row[0]).alias("epoch_seconds"),
            *values,
        )

    def reparse_timestamp(candle: Column, timestamp_text: Column) -> Column:
        return candle.withField(
            "epoch_seconds",
            _to_exact_bigint(timestamp_text.try_cast("decimal(38, 18)")),
        )

    candles = F.transform(rows, to_struct)
    reparsed = F.zip_with(
        candles,
        F.regexp_extract_all("payload", F.lit(_TIME_PATTERN)),
        reparse_timestamp,
    )
    return F.when(
        F.exists(rows, lambda row: F.abs(row[0]) >= _EXACT_INTEGER_LIMIT), reparsed
    ).otherwise(candles)


def _to_exact_bigint(number: Column) -> Column:
    return F.when(number == number.try_cast("bigint"), number.try_cast("bigint"))
