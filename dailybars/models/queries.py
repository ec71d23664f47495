"""Query entry points that fit each model to the tables in a data or warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.models import (
    anomalies,
    betas,
    clusters,
    factors,
    forecasts,
    peers,
    proxies,
    states,
    volatility,
)
from dailybars.models.vectors import return_vectors
from dailybars.sources.tables import read_assets, read_macro, read_prices


def ewma_trend_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted trends and volatility over each symbol's full history."""
    return volatility.ewma_trends(read_prices(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast next-day volatility."""
    return volatility.fit_garch(read_prices(spark, data_dir))


def macro_factor_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's betas to Bitcoin, the Treasury yield, the dollar, gold and oil."""
    return betas.factor_betas(read_prices(spark, data_dir), read_macro(spark, data_dir))


def best_macro_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three macro metrics most strongly correlated with each asset."""
    return proxies.best_macro_proxies(
        read_prices(spark, data_dir), read_macro(spark, data_dir)
    )


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's five approximate nearest neighbours by daily returns."""
    return peers.correlated_peers(return_vectors(read_prices(spark, data_dir)))


def return_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of all assets' daily returns."""
    return factors.principal_components(return_vectors(read_prices(spark, data_dir)))


def asset_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into eight groups with similar daily returns."""
    return clusters.behaviour_clusters(return_vectors(read_prices(spark, data_dir)))


def daily_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily trading range on the dates held out from training."""
    return forecasts.range_forecast(read_prices(spark, data_dir))


def missing_close_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null closes, and estimate held-out known closes for validation."""
    return forecasts.close_estimates(read_prices(spark, data_dir))


def learned_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probabilities of the calm and stressed market regimes for each date."""
    return states.detect_market_regimes(
        read_prices(spark, data_dir), read_macro(spark, data_dir)
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and reason for every stored bar, relative to its asset type."""
    return anomalies.anomaly_scores(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )
