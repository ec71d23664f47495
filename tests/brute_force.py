"""Plain pandas versions of the models' inputs, to check the distributed ones against."""

import numpy as np
import pandas as pd

from dailybars.sources.tables import table_path


def read(data_dir: str, name: str) -> pd.DataFrame:
    """A table in which every infinite number has become NaN."""
    return pd.read_parquet(table_path(data_dir, name)).replace(
        [np.inf, -np.inf], np.nan
    )


def close_matrix(data_dir: str) -> pd.DataFrame:
    """The finite positive closes, with a row per date and a column per symbol."""
    return (
        read(data_dir, "fact_prices_daily")
        .query("close > 0")
        .pivot(index="date", columns="symbol", values="close")
    )


def return_matrix(data_dir: str) -> pd.DataFrame:
    """The return from each such close to its symbol's next."""
    closes = close_matrix(data_dir).sort_index()
    return closes / closes.ffill().shift() - 1


def unit_vectors(data_dir: str) -> pd.DataFrame:
    """Centred returns of length 1, with a row per symbol that has at least 60 returns that are not all equal."""
    moves = return_matrix(data_dir)
    moves = moves.loc[:, (moves.count() >= 60) & (moves.nunique() > 1)].dropna(
        how="all"
    )
    centred = (moves - moves.mean()).fillna(0)
    return (centred / np.sqrt((centred**2).sum())).T


def prices_from_log_returns(moves: np.ndarray) -> list[float]:
    """Closes that have these logarithmic returns."""
    return np.exp(np.cumsum([0, *moves])).tolist()
