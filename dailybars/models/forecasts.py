"""Models pooled over all assets, trained on the dates before a split and applied from it on."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import is_valid_price
from dailybars.models.regression import fit_pooled
from dailybars.operators.series import series_window

SPLIT_DATE = "2024-11-01"

# How many earlier rows each input of the range model averages: a day, a week, a month and a quarter.
RANGE_HORIZONS = (1, 5, 20, 60)


def range_forecast(
    prices: DataFrame, split: str = SPLIT_DATE, min_history: int = 20
) -> DataFrame:
    """Each day's range, ln(high / low), beside its forecast from the symbol's earlier ranges.

    The model is a heterogeneous autoregression (Corsi, 2009) on the square root of the range. On that
    scale errors are about symmetric, so the forecast is near the median and slipped decimals weigh little.
    """
    ranges = _with_log_range(prices).withColumn("root", F.sqrt("range"))
    inputs = {f"mean_{rows}": rows for rows in RANGE_HORIZONS}
    examples = _with_lagged_means(ranges, "root", inputs).filter(
        F.col("n_earlier") >= min_history
    )

    is_training = F.col("date") < F.lit(split).cast("date")
    root = fit_pooled(
        examples.filter(is_training), "root", dict.fromkeys(inputs, 1 / len(inputs))
    )
    predicted = F.greatest(root, F.lit(0.0)) ** 2
    return examples.filter(~is_training).select(
        "symbol",
        "date",
        F.col("range").alias("actual_range"),
        predicted.alias("predicted_range"),
    )


def close_estimates(prices: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    """An estimate for every null close and, to prove the model, for the known closes from the split on.

    A bar that opened near one end of its range tends to close near the other, the more so the wider
    the range is for that symbol. The model learns this from opens, highs and lows alone.
    """
    low = F.col("low")
    high = F.col("high")
    close = F.col("close")

    def off_centre(price: str) -> Column:
        return F.zeroifnull(F.try_divide(F.col(price) - low, high - low) - 0.5)

    tilt = off_centre("open")
    width = F.zeroifnull(
        F.try_divide("range", F.col("range") + F.col("usual_range")) - 0.5
    )
    inputs = {"tilt": tilt, "tilt_cubed": tilt**3, "tilt_by_width": tilt * width}
    usable = _with_log_range(prices).filter(F.col("open").between(low, high))
    bars = _with_lagged_means(usable, "range", {"usual_range": 20})
    bars = bars.withColumns({**inputs, "place": off_centre("close")})

    is_known = close.between(low, high)
    is_early = F.col("date") < F.lit(split).cast("date")
    place = fit_pooled(
        bars.filter(is_known & is_early),
        "place",
        {"tilt": -0.5, "tilt_cubed": 0, "tilt_by_width": 0},
    )
    estimate = F.least(F.greatest(low + (place + 0.5) * (high - low), low), high)
    wanted = bars.filter(close.isNull() | (is_known & ~is_early))
    return wanted.select("symbol", "date", close, estimate.alias("estimated_close"))


def _with_log_range(prices: DataFrame) -> DataFrame:
    sound = prices.filter(
        is_valid_price("low") & is_valid_price("high") & (F.col("high") >= F.col("low"))
    )
    return sound.withColumn(
        "range", F.log(F.least(F.col("high") / F.col("low"), F.lit(sys.float_info.max)))
    )


def _with_lagged_means(
    rows: DataFrame, value: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add `n_earlier` and, under each name, the mean of a value over up to so many of the symbol's earlier rows.

    Each mean is a difference of running totals. A sliding frame would be added up anew for every row.
    """
    earlier = series_window().rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.withColumns(
        {"total": F.sum(value).over(earlier), "n_earlier": F.count(value).over(earlier)}
    )

    def mean(span: int) -> Column:
        expired = F.zeroifnull(F.lag("total", span).over(series_window()))
        return F.try_divide(F.col("total") - expired, F.least("n_earlier", F.lit(span)))

    return totals.withColumns({name: mean(span) for name, span in spans.items()})
