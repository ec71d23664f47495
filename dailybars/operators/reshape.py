"""Reshape between wide quotes, long-format cells (`field`, `symbol`, `value`) and conformed rows."""

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.errors import HeaderError
from dailybars.functions import quoted
from dailybars.functions.numbers import is_present
from dailybars.functions.tickers import metric_name
from dailybars.market import (
    BAR_VALUES,
    CANDLE_VALUES,
    MACRO_FIELD,
    MACRO_MARKET,
    METRIC_NAMES,
    QUOTE_FIELDS,
    QUOTE_SOURCE,
)
from dailybars.sources import wide as wide_table
from dailybars.sources.frames import BAR_ORDER, CELL_ORDER


def unpivot(wide_df: DataFrame, field: str | None = None) -> DataFrame:
    """Unpivot a nested or flat wide table to one row per cell, optionally for a single `field`. Nulls are kept."""
    cells = [
        cell
        for cell in wide_table.get_value_cells(wide_df)
        if field in (None, cell.field)
    ]
    if not cells:
        raise HeaderError(f"No column holds the field {field} among {wide_df.columns}")
    values = F.array(*(cell.value.cast("double") for cell in cells))
    long_df = wide_df.select(
        *wide_table.get_row_columns(wide_df),
        F.posexplode(values).alias("cell_no", "value"),
    )
    # Look up the field and ticker after the explode to avoid building an array of names per row.
    cell_index = F.col("cell_no")
    return long_df.select(
        *map(quoted, long_df.columns[:-2]),
        F.lit([cell.field for cell in cells])[cell_index].alias("field"),
        F.lit([cell.ticker for cell in cells])[cell_index].alias("symbol"),
        "value",
    )


def pivot(
    cells: DataFrame, keys: Sequence[str], fields: Sequence[str], sort_key: Column
) -> DataFrame:
    """Pivot to one row per key and one column per field, taking the first non-missing value by `sort_key`.

    Rows with a null key and keys with no values are dropped. A key whose only values are in unrequested
    fields still gets a row. Spark column names are case-insensitive, so a field whose name collides with
    another gets a numeric suffix, such as `close_1` alongside `Close`.
    """
    populated = cells.dropna(subset=list(keys)).filter(is_present("value"))
    aggregates = [
        F.min_by("value", F.when(F.col("field") == name, sort_key)) for name in fields
    ]
    pivoted = (
        populated.groupBy(*keys).agg(*aggregates)
        if aggregates
        else populated.select(*keys).distinct()
    )
    return pivoted.toDF(*_disambiguate_names([*keys, *fields]))


def populated_fields(cells: DataFrame) -> list[str]:
    """Return the sorted names of the fields that have at least one value."""
    limit = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    fields_df = cells.filter(is_present("value")).select("field").dropna().distinct()
    fields = {row.field for row in fields_df.limit(limit + 1).collect()}
    if len(fields) > limit:
        raise HeaderError(
            f"The cells name more fields than the {limit} that spark.sql.pivotMaxValues allows"
        )
    return sorted(fields)


def pivot_download_bars(
    cells: DataFrame, fields: Sequence[str] = tuple(QUOTE_FIELDS)
) -> DataFrame:
    """Pivot to one row per download, time and ticker. Duplicates resolve to the lowest `cell_no`, then `row_no`."""
    # Pack the sort key into one integer so that the pivot remains a hash aggregation.
    sort_key = F.shiftleft(F.col("cell_no").cast("bigint"), 32) + F.col("row_no")
    return pivot(cells, (*BAR_ORDER, "symbol"), fields, sort_key)


def coalesce_quotes(
    wide_df: DataFrame, time_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Merge overlapping wide rows into one bar per time and ticker.

    Each field takes its first non-missing value by `order_cols`. Among rows with the same time and null pattern,
    only the first can contribute, so the rest are dropped up front to avoid unpivoting refetched duplicates.
    """
    cells = wide_table.get_value_cells(wide_df)
    null_mask = F.concat(
        *(F.when(cell.value.isNull(), "-").otherwise("x") for cell in cells)
    )
    row = F.struct(*order_cols, *(cell.value.alias(cell.flat_name) for cell in cells))
    grouped = wide_df.select(
        time_col, null_mask.alias("holes"), row.alias("row")
    ).groupBy(time_col, "holes")
    long_df = unpivot(grouped.agg(F.min("row").alias("row")).select(time_col, "row.*"))
    return pivot(
        long_df,
        [time_col, "symbol"],
        list(dict.fromkeys(cell.field for cell in cells)),
        F.struct(*order_cols),
    )


def conform_prices(
    bars: DataFrame, time_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform pivoted quotes to the price schema. Only the adjusted close is optional; unknown fields are dropped."""
    vendor_cols = {
        name: field for field, name in QUOTE_FIELDS.items() if field in bars.columns
    }
    source_cols = {
        name: name
        for name in (*keep, time_col, "symbol", *BAR_VALUES)
        if name in bars.columns
    } | vendor_cols
    renamed = bars.select(
        *(quoted(source).alias(name) for name, source in source_cols.items())
    )
    if missing_cols := [
        name
        for name in (time_col, "symbol", *CANDLE_VALUES)
        if name not in renamed.columns
    ]:
        raise HeaderError(f"The quotes lack {', '.join(missing_cols)}")
    return renamed.select(
        *keep,
        F.col(time_col).cast("date").alias("date"),
        "symbol",
        *(name for name in BAR_VALUES if name in renamed.columns),
        F.lit(QUOTE_SOURCE).alias("source"),
    )


def macro_rows(cells: DataFrame) -> DataFrame:
    """Convert macro download cells to conformed rows, using the unadjusted close as the value."""
    return conform_macro(
        label_metrics(cells.filter(F.col("field") == MACRO_FIELD)),
        "quote_time",
        CELL_ORDER,
    )


def label_metrics(
    cells: DataFrame, metric_names: Mapping[str, str] = METRIC_NAMES
) -> DataFrame:
    """Add the `metric` name for each macro ticker. Values are not rescaled."""
    return cells.withColumn("metric", metric_name("symbol", metric_names))


def conform_macro(
    labelled: DataFrame, time_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform labelled closes to the macro schema. Missing values are dropped; zero and negative values are valid."""
    return labelled.filter(is_present("value")).select(
        *keep,
        F.col(time_col).cast("date").alias("date"),
        "symbol",
        "metric",
        "value",
        F.lit(QUOTE_SOURCE).alias("source"),
        F.lit(MACRO_MARKET).alias("asset_type"),
    )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to names that collide case-insensitively. Standard quote fields, then earlier names, win."""
    used_names = {name.lower() for name in names if name in QUOTE_FIELDS}
    result = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
        result.append(
            name
            if name in QUOTE_FIELDS
            else next(alias for alias in candidates if alias.lower() not in used_names)
        )
        used_names.add(result[-1].lower())
    return result
