"""Score bars by how rare their shape is for their asset type.

This is a histogram-based outlier score (Goldstein and Dengel, 2012). Training counts bars per feature
and bin, and scoring is a lookup, so the model is non-parametric and each score is explainable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import finite_or_null, is_finite, price_or_null
from dailybars.operators.series import (
    series_window,
    previous_value,
    so_far,
    with_asset_type,
)
from dailybars.operators.skew import skew_join
from dailybars.runtime.scratch import materialize

ANOMALY_FEATURES = (
    "move",
    "opening_gap",
    "body",
    "upper_wick",
    "lower_wick",
    "range",
    "volume",
    "repeated_close",
)

# Bins have equal width on the asinh scale: narrow near zero and progressively wider in the tails.
BINS_PER_UNIT = 3
OUTER_BIN = 15
INVALID_BIN = 2 * OUTER_BIN + 1
BINS = INVALID_BIN + 1

# Default daily log range for a symbol that has no bar with a positive range.
FALLBACK_RANGE = 0.03


def anomaly_scores(
    prices: DataFrame, assets: DataFrame, odds_threshold: float = 500
) -> DataFrame:
    """Return each bar's `anomaly_score`, its rarest feature as `reason`, and an `is_anomaly` flag.

    A feature's surprisal is the log ratio of its modal bin's count to the count of this bar's bin. The score
    is the L2 norm of the surprisals, and `is_anomaly` is true if any count ratio exceeds `odds_threshold`.
    """
    bars = materialize(with_asset_type(_bin_features(prices), assets))
    scored = skew_join(
        bars, materialize(_surprisal_tables(bars)), ["asset_type"], "left"
    ).withColumns(
        {
            feature: F.zeroifnull(F.get("surprises", feature))
            for feature in ANOMALY_FEATURES
        }
    )
    max_surprisal = F.greatest(*ANOMALY_FEATURES)
    reason = F.coalesce(
        *(
            F.when((F.col(feature) == max_surprisal) & (max_surprisal > 0), feature)
            for feature in ANOMALY_FEATURES
        )
    )
    return scored.select(
        "date",
        "symbol",
        "asset_type",
        F.sqrt(sum(F.col(feature) ** 2 for feature in ANOMALY_FEATURES)).alias(
            "anomaly_score"
        ),
        reason.alias("reason"),
        (F.exp(max_surprisal) > odds_threshold).alias("is_anomaly"),
    )


def _bin_features(prices: DataFrame) -> DataFrame:
    """Map each bar's features to bin indices unique across features. Prices are scaled by the symbol's median log range."""
    symbol_window = Window.partitionBy("symbol")
    open_, high, low, close = map(
        _safe_log, map(F.col, ("open", "high", "low", "close"))
    )
    volume = _safe_log(
        F.when(F.col("volume") >= 0, F.col("volume") + 1).otherwise(F.col("volume"))
    )
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    enriched = prices.withColumns(
        {
            "last_close": F.log(
                F.last(price_or_null("close"), ignorenulls=True).over(preceding_window)
            ),
            "unit": F.coalesce(
                F.median(price_or_null(high - low)).over(symbol_window),
                F.lit(FALLBACK_RANGE),
            ),
            "usual_volume": F.zeroifnull(
                F.median(finite_or_null(volume)).over(symbol_window)
            ),
            "row_no": F.row_number().over(series_window()),
            "has_moved": F.coalesce(
                F.col("close") != previous_value("close"), F.lit(True)
            ),
        }
    )
    last_close = F.col("last_close")
    scale = F.col("unit")
    row_no = F.col("row_no")
    midpoint = (open_ + close) / 2
    half_body = F.abs(close - open_) / 2
    feature_exprs = {
        "move": (close - last_close) / scale,
        "opening_gap": (open_ - last_close) / scale,
        "body": (close - open_) / scale,
        "upper_wick": (high - midpoint - half_body) / scale,
        "lower_wick": (midpoint - half_body - low) / scale,
        "range": (high - low) / scale,
        "volume": volume - F.col("usual_volume"),
        "repeated_close": row_no
        - F.max(F.when(F.col("has_moved"), row_no)).over(so_far()),
    }
    features = enriched.select(
        "date",
        "symbol",
        *(feature_exprs[feature].alias(feature) for feature in ANOMALY_FEATURES)
    )
    return features.withColumns(
        {
            feature: _bin(F.col(feature)) + i * BINS
            for i, feature in enumerate(ANOMALY_FEATURES)
        }
    )


def _safe_log(value: Column) -> Column:
    """Return the natural log, or NaN for a non-positive value. Nulls stay null, as missing data is not an anomaly here."""
    return F.when(value <= 0, float("nan")).otherwise(F.log(value))


def _bin(feature: Column) -> Column:
    # The epsilon stops rounding error from pushing a zero-length wick into a negative bin.
    raw_bin = F.floor(F.asinh(feature) * BINS_PER_UNIT + 1e-6)
    clamped = (
        F.greatest(F.least(raw_bin, F.lit(OUTER_BIN)), F.lit(-OUTER_BIN)) + OUTER_BIN
    )
    return (
        F.when(is_finite(feature), clamped)
        .when(feature.isNotNull(), INVALID_BIN)
        .cast("int")
    )


def _surprisal_tables(bars: DataFrame) -> DataFrame:
    """Build a `surprises` lookup array per asset type, indexed by bin."""
    bins = bars.select(
        "asset_type", F.explode(F.array(*ANOMALY_FEATURES)).alias("slot")
    ).dropna()
    counts = bins.groupBy("asset_type", "slot").count()
    max_count = F.max("count").over(
        Window.partitionBy("asset_type", F.floor(F.col("slot") / BINS))
    )
    entries = counts.select(
        "asset_type", F.struct("slot", F.log(max_count / F.col("count"))).alias("entry")
    )
    tables = entries.groupBy("asset_type").agg(
        F.map_from_entries(F.collect_list("entry")).alias("by_slot")
    )
    bin_indices = F.sequence(F.lit(0), F.lit(len(ANOMALY_FEATURES) * BINS - 1))
    return tables.select(
        "asset_type",
        F.transform(bin_indices, lambda i: F.col("by_slot")[i]).alias("surprises"),
    )
