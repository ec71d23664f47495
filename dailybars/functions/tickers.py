"""Validation, filtering and mapping of the tickers in the quote vendor's column headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailybars.functions import ColumnOrName, column
from dailybars.market import METRIC_NAMES


def is_ticker(name: ColumnOrName) -> Column:
    """Check whether a header is a ticker. The vendor leaves other headers null, blank or 'nan'."""
    name = column(name)
    return (name != "nan") & name.rlike(r"(?U)\S")


def is_listed(name: ColumnOrName, allowlist: Sequence[str] | None) -> Column:
    """Check whether a ticker is in `allowlist`. `None` matches all tickers; an empty list raises ValueError."""
    validate_tickers(allowlist)
    return F.lit(True) if allowlist is None else column(name).isin(*allowlist)


def validate_tickers(tickers: Sequence[str] | None) -> None:
    """Raise ValueError if `tickers` is a bare string or an empty list, which would match nothing."""
    if isinstance(tickers, str):
        raise ValueError(f"Expected a list of tickers, not the text {tickers!r}")
    if tickers is not None and not tickers:
        raise ValueError("The ticker list is empty")


def metric_name(
    ticker: ColumnOrName, names: Mapping[str, str] = METRIC_NAMES
) -> Column:
    """Map a macro ticker to its metric name in `names`, falling back to the ticker itself."""
    lookup = F.create_map(*(F.lit(text) for entry in names.items() for text in entry))
    return F.coalesce(
        F.try_element_at(lookup.cast("map<string,string>"), column(ticker)), ticker
    )
