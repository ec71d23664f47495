"""Generate small synthetic versions of all ten tables, with far more bad data than any real vendor feed."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from dailybars import schemas
from dailybars.market import (
    BAR_VALUES,
    BITCOIN,
    BITCOIN_ETFS,
    MACRO_PROXIES,
    METRIC_NAMES,
    QUOTE_FIELDS,
)
from tests.builders import (
    INF,
    NAN,
    NEW_YEAR_EPOCH,
    day,
    make_quote_frame,
    make_raw_row,
    response,
    save,
)

# The last two names sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = ("ibit", " IBIT ", "", "A.B__C=^", "x" * 120, "Ａ", "\U0001f4c8")
PAIRS = (
    "ETH-BTC",
    "BTC-ETH",
    "SOL-ETH",
    "DOT-SOL",
    "USD-EUR",
    "BTC-EUR",
    "AAA-BBB",
    "CCC-CCC",
    "XY-USD",
    "ADA-USD\n",
)
WATCH_LIST = (*BITCOIN_ETFS, "ZOVQE__U", *METRIC_NAMES)
BAD_NUMBERS = (None, NAN, INF, -INF, 0.0, -0.0, -1.0)
BAD_DATES = (
    None,
    "",
    "2024",
    "2024-02-30",
    "2024-9-1",
    " 2024-09-01",
    "2024-09-01\n",
    "2024-09-01T00",
    "0000-01-01",
)

# Synthetic responses, each deliberately malformed in a different way.
BAD_PAYLOADS = (
    None,
    "",
    "null",
    "[null]",
    "[[]]",
    "[1,2,3,4,5,6]",
    '{"message":"made-up error"}',
    "<html>made-up outage page</html>",
    "[[1704067200,1,2,3,4,5]",
    "[[1704067200,1,2,3,4,5]] trailing",
    "[[1704067200,1,2,3,4,5]][[1704067200,1,2,3,4,5]]",
    "[[1704067200,1,2,3,4]]",
    "[[1704067200,1,2,3,4,5,6]]",
    "[[1704067200,1,2,3,4,5],null]",
    '[[1704067200,1,2,"3",4,5]]',
    '[[1704067200,1,2,"NaN",4,5]]',
    "[[1704067200,1,2,true,4,5]]",
    "[[1704067200,1,2,[3],4,5]]",
    "[[1704067200,1,2,03,4,5]]",
    "[[1704067200,1,2,3.,4,5]]",
    "[[1704067200,1,2,3,4,5],[1704153600,1,2,3e,4,5]]",
    "[[1704067200.5,1,2,3,4,5]]",
    "[[null,1,2,3,4,5]]",
    "[[9223372036854775808,1,2,3,4,5]]",
)

# Clocks in New York skip from 02:00 to 03:00 on this day.
DST_TRANSITION = datetime(2024, 3, 10)
# Candles cluster around the DST gap and the default range boundaries: 2024-01-01, 2025-02-01 and 2025-02-21.
CANDLE_TIMES = (
    NEW_YEAR_EPOCH + 69 * 86400 + 7200,
    NEW_YEAR_EPOCH,
    NEW_YEAR_EPOCH + 397 * 86400,
    NEW_YEAR_EPOCH + 417 * 86400,
)
STORED_DAYS = range(215, 375)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write the edge-case tables to ``data_dir`` as Parquet."""
    generator = _TableGenerator(seed)
    prices = generator.prices()
    tables = {
        "fact_prices_daily": (prices, schemas.FACT_PRICES),
        "fact_macro_market_daily": (generator.macro(), schemas.FACT_MACRO),
        "dim_asset": (generator.assets(prices), schemas.DIM_ASSET),
        "raw_prices": (
            generator.batches((BITCOIN, "IBIT", "NEW", *EDGE_CASE_NAMES)),
            schemas.RAW_PRICES,
        ),
        "raw_candles": (
            generator.batches((BITCOIN, "ETH-BTC", "NEW", "btc-usd")),
            schemas.RAW_CANDLES,
        ),
        "raw_macro": (
            generator.batches((*MACRO_PROXIES, BITCOIN, "gold", "")),
            schemas.RAW_MACRO,
        ),
        "candle_payloads": (generator.responses(), schemas.CANDLE_PAYLOADS),
        "etf_frames": (
            generator.frames((BITCOIN, "IBIT", "NEW", *EDGE_CASE_NAMES)),
            schemas.QUOTE_FRAMES,
        ),
        "macro_frames": (
            generator.frames((*METRIC_NAMES, "GOLD", "^VIX", "gc=f")),
            schemas.QUOTE_FRAMES,
        ),
        "quotes_nested": generator.wide_quotes(),
    }
    for name, (rows, schema) in tables.items():
        generator.shuffle(rows)
        save(data_dir / f"{name}.parquet", rows, schema)


class _TableGenerator(random.Random):
    def spoil(self, value, probability: float, replacements=BAD_NUMBERS):
        return self.choice(replacements) if self.random() < probability else value

    def walk(self, level: float) -> list[float]:
        return [level := level * math.exp(self.gauss(0, 0.02)) for _ in STORED_DAYS]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Duplicate 10% of the rows and add skew by repeating the first until it is about a third of the table."""
        return rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)

    def bars(
        self, symbol: str, closes: list[float], error_rate: float, weekends: bool = True
    ) -> list[dict]:
        rows = []
        for day_no, close in zip(STORED_DAYS, closes):
            if (
                day(day_no).weekday() >= 5 and not weekends
            ) or self.random() < error_rate:
                continue
            open_price = close * self.uniform(0.98, 1.02)
            high = max(open_price, close) * self.uniform(1, 1.01)
            low = min(open_price, close) * self.uniform(0.99, 1)
            reported_close = self.spoil(close, error_rate / 5, [close * 10])
            values = (
                open_price,
                high,
                low,
                reported_close,
                close * (0.5 if day_no < 300 else 1),
                self.randrange(1, 50),
            )
            bar = {
                name: self.spoil(value, error_rate)
                for name, value in zip(BAR_VALUES, values)
            }
            metadata = {
                "currency": self.spoil("USD", error_rate, [None]),
                "source": self.choice(["a", "a", "A", "UNKNOWN", None]),
            }
            rows.append({"date": day(day_no), "symbol": symbol, **bar, **metadata})
        return rows

    def prices(self) -> list[dict]:
        btc_closes = self.walk(50_000)
        btc_closes[100:150] = [btc_closes[100]] * 50
        rows = self.bars(BITCOIN, btc_closes, 0.01)
        for etf in (*BITCOIN_ETFS, *EDGE_CASE_NAMES):
            rows += self.bars(etf, self.walk(40), 0.04, weekends=False)
        for pair in PAIRS:
            rows += self.bars(pair, self.walk(2), 0.04)
        rows += self.bars("FLAT", [0.1] * len(STORED_DAYS), 0)
        rows += self.bars("SEESAW", [2.0, 1.0, 2.0] * 30, 0)
        rows += self.bars("SINGLE", [5.0], 0)
        rows += [
            {"date": day(day_no), "symbol": "BLANK", "source": "never filled"}
            for day_no in (220, 260)
        ]
        alias_bars = self.bars("", self.walk(9), 0)
        for symbol, start, end in (
            ("THIRD", 0, 20),
            ("FIRST", 15, 40),
            ("SECOND", 35, 60),
            ("NEARLY", 56, 80),
        ):
            rows += [{**row, "symbol": symbol} for row in alias_bars[start:end]]
        return rows

    def macro(self) -> list[dict]:
        histories = {name: self.walk(80) for name in (*MACRO_PROXIES, "gold", BITCOIN)}
        histories["NEAR ZERO"] = [value - 80 for value in self.walk(80)]
        rows = [
            {
                "date": day(day_no),
                "metric": metric,
                "value": self.spoil(value, 0.02),
                "source": "a",
            }
            for metric, history in {
                **histories,
                "PEG": [0.3] * 150,
                "ENDED": self.walk(3)[:25],
            }.items()
            for day_no, value in zip(STORED_DAYS[5:-3], history)
            if day(day_no).weekday() < 5
        ]
        gold_copies = [
            {**row, "metric": name}
            for row in rows
            if row["metric"] == "gold"
            for name in EDGE_CASE_NAMES[-2:]
        ]
        return (
            rows + gold_copies + [{"date": day(300), "metric": "BLANK", "value": NAN}]
        )

    def assets(self, prices: list[dict]) -> list[dict]:
        asset_types = {
            row["symbol"]: "CRYPTO" if "-" in row["symbol"] else "ETF" for row in prices
        }
        asset_types.update(
            {
                "UNPRICED": "ETF",
                "ibit": None,
                "SEESAW": "ALL",
                "SINGLE": "UNKNOWN",
                "FIRST": "etf",
                BITCOIN: "ETF",
            }
        )
        del asset_types["GBTC"]
        return [
            {
                "symbol": symbol,
                "asset_type": asset_type,
                "source": self.choice(["test", None]),
            }
            for symbol, asset_type in asset_types.items()
        ]

    def batches(self, names: tuple[str, ...]) -> list[dict]:
        rows = []
        for batch_id in range(-2, 40):
            fetched_at = DST_TRANSITION + timedelta(
                hours=self.choice([2.5, 23.9, 24, 50, 170])
            )
            error_rate = self.spoil(0, 0.2, [0.3])
            for row_no in range(self.randrange(1, 12)):
                day_no = self.choice([243, 244, 245, 246, 400]) if row_no else 245
                name = self.choice(names) if row_no else names[0]
                values = {
                    column: self.spoil(self.spoil(40.0, 0.1, [40.1, 41.0]), 0.05)
                    for column in (*BAR_VALUES, "value")
                }
                row = make_raw_row(
                    batch_id,
                    row_no,
                    self.spoil(day_no, error_rate, BAD_DATES),
                    self.spoil(name, error_rate / 2, [None]),
                    None,
                )
                rows.append(
                    {
                        **row,
                        **values,
                        "fetched_at": fetched_at,
                        "source": self.spoil("test", 0.2, [None, "b"]),
                    }
                )
        return self.with_copies(rows)

    def responses(self) -> list[dict]:
        rows = [
            response(-1 - i, payload)
            for i, payload in enumerate((*BAD_PAYLOADS, "[]", " [\n] "))
        ]
        for response_id in range(150):
            granularity = self.choice([60, 60, 3600, 43200, 86400, 86400])
            base_epoch = self.choice(CANDLE_TIMES)
            candles = [
                [
                    base_epoch + self.randrange(-3, 4) * granularity,
                    *(
                        self.spoil(self.random() / 1e5, 0.2, [None, -3, 0])
                        for _ in range(5)
                    ),
                ]
                for _ in range(self.randrange(1, 6))
            ]
            metadata = {
                "product_id": self.choice([BITCOIN, BITCOIN, "ETH-BTC", "btc-usd"]),
                "granularity": granularity,
                "http_status": self.spoil(200, 0.5, [None, 399, 400, 429, 503]),
                "fetched_at": self.call_time(),
            }
            rows.insert(
                0,
                response(
                    response_id,
                    json.dumps(candles, indent=self.choice([None, 1])),
                    **metadata,
                ),
            )
        return self.with_copies(rows)

    def call_time(self) -> datetime:
        return DST_TRANSITION + timedelta(
            seconds=300 * self.randrange(-8, 40), microseconds=self.randrange(2)
        )

    def quote_time(self) -> datetime | None:
        timestamp = datetime(2024, 8, 30) + timedelta(
            days=self.randrange(4), hours=self.choice([0, 0, 23.5])
        )
        return self.spoil(
            timestamp,
            0.3,
            [
                None,
                datetime(2023, 12, 31, 23),
                datetime(2024, 1, 1),
                DST_TRANSITION.replace(hour=2),
            ],
        )

    def frames(self, symbols: tuple[str, ...]) -> list[dict]:
        rows = []
        for download_id in range(30):
            fields = [
                self.spoil(field, 0.06, [None, "Dividends", field.lower()])
                for field in QUOTE_FIELDS
            ]
            tickers = [
                self.spoil(self.choice(symbols), 0.2, [None, "nan", " \t", "　"])
                for _ in range(3)
            ]
            for row_no in range(self.randrange(1, 7)):
                header = [
                    (field, ticker)
                    for field in fields
                    for ticker in self.sample(tickers, self.randrange(2, 4))
                ]
                cells = [
                    (*column_key, self.spoil(self.uniform(1, 9), 0.3))
                    for column_key in header
                ]
                rows.append(
                    make_quote_frame(download_id, row_no, self.quote_time(), cells)
                )
        rows[-1]["cells"].insert(0, None)
        empty_frames = [
            (None, None),
            (None, []),
            (DST_TRANSITION, None),
            (DST_TRANSITION, [("Close", "nan", 1.0)]),
        ]
        return self.with_copies(
            rows
            + [
                make_quote_frame(100 + i, 0, *frame)
                for i, frame in enumerate(empty_frames)
            ]
        )

    def wide_quotes(self):
        def make_cells(field: str) -> dict:
            bad_values = [None, 0] if field == "volume" else BAD_NUMBERS
            return {
                ticker: self.spoil(self.randrange(1, 999), 0.5, bad_values)
                for ticker in WATCH_LIST
                if ticker != "ARKB"
            }

        rows = [
            {
                **make_quote_frame(download_id, row_no, self.quote_time(), None),
                **{
                    field: self.spoil(make_cells(field), 0.2, [None])
                    for field in BAR_VALUES
                },
            }
            for download_id in range(8)
            for row_no in range(4)
        ]
        value_types = {
            field: schemas.schema(
                **dict.fromkeys(
                    WATCH_LIST, schemas.BIGINT if field == "volume" else schemas.DOUBLE
                )
            )
            for field in BAR_VALUES
        }
        id_types = {
            column.name: column.dataType for column in schemas.QUOTE_FRAMES[:-1]
        }
        return self.with_copies(rows), schemas.schema(**id_types, **value_types)
