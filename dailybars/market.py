"""Instrument, vendor and field name constants shared by the jobs."""

BITCOIN = "BTC-USD"
BITCOIN_ETFS = ("IBIT", "FBTC", "GBTC", "BITB", "ARKB")
SPOT_CHECK_ETFS = ("IBIT", "FBTC")

TREASURY_YIELD = "US_10Y_TREASURY_YIELD"
DOLLAR_INDEX = "US_DOLLAR_INDEX"
GOLD = "GOLD"
OIL = "OIL_WTI"

# Maps the vendor tickers of the four macro proxies to their stored metric names.
METRIC_NAMES = {
    "^TNX": TREASURY_YIELD,
    "DX-Y.NYB": DOLLAR_INDEX,
    "GC=F": GOLD,
    "CL=F": OIL,
}
MACRO_PROXIES = tuple(METRIC_NAMES.values())

# Asset types, and the fallback label used in reports for a missing type or source.
ETF = "ETF"
CRYPTO = "CRYPTO"
MACRO_MARKET = "MACRO_MARKET"
UNKNOWN = "UNKNOWN"

# Labels stored in the `source` and `currency` columns.
QUOTE_SOURCE = "yahoo_finance"
EXCHANGE_SOURCE = "coinbase_exchange"
USD = "USD"

# Maps the quote vendor's header fields to bar column names.
QUOTE_FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
REQUIRED_PRICE_FIELDS = ("Close", "High", "Low", "Open", "Volume")
MACRO_FIELD = "Close"

BAR_VALUES = tuple(QUOTE_FIELDS.values())
CANDLE_VALUES = ("open", "high", "low", "close", "volume")

HISTORY_START = "2024-01-01"
