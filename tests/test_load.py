"""Tests for warehouse creation and batch loads."""

import pytest

from dailybars import schemas
from dailybars.errors import HeaderError, InputError, KeyViolationError
from dailybars.plans.load import (
    load_assets,
    load_macro,
    load_prices,
    load_rejection_path,
)
from dailybars.quality.keys import verify_keys
from dailybars.sources.keyed_table import KeyedTable
from dailybars.sources.warehouse import PRICES, Warehouse
from dailybars.streaming.prices import PriceUpsert
from tests.builders import NAN, day, get_file_mtimes, make_raw_row, save, collect_sorted

SCHEMA_WITHOUT_IDS = schemas.RAW_CANDLES[3:]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def load(spark, tmp_path, warehouse):
    def run_load(rows, asset_type="ETF", schema=schemas.RAW_PRICES, **options):
        return load_prices(
            spark,
            save(tmp_path / "raw", rows, schema),
            warehouse.root,
            asset_type,
            **options,
        )

    return run_load


def test_new_warehouse_registers_empty_views_with_expected_schemas(spark, warehouse):
    warehouse.create().register_views()
    for name, table in warehouse.tables.items():
        assert spark.table(name).schema == table.spec.schema
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 0


def test_create_and_import_do_not_overwrite_existing_tables(warehouse, odd_dir):
    mtimes_before = get_file_mtimes(warehouse.import_from(odd_dir).root)
    warehouse.create()
    with pytest.raises(InputError):
        warehouse.import_from(odd_dir)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_load_upserts_rows_idempotently(load):
    load([make_raw_row(9, 0, 1, "A", 1.0), make_raw_row(9, 1, 2, "A", 2.0)])
    for _ in range(2):
        fact_df = load(
            [
                make_raw_row(2, 1, 2, "A", 20.0),
                make_raw_row(2, 0, 2, "A", 7.0),
                make_raw_row(1, 5, 2, "A", 8.0),
                make_raw_row(1, 6, 3, "A", NAN),
            ]
        )
        assert collect_sorted(fact_df, "date", "close", "currency") == [
            (day(1), 1.0, "USD"),
            (day(2), 20.0, "USD"),
            (day(3), None, "USD"),
        ]


def test_load_preserves_daily_partitioning_and_rewrites_only_affected_days(
    spark, load, warehouse
):
    Warehouse(spark, warehouse.root, daily_partitions=True).create()
    load([make_raw_row(1, 0, 1, "A", 1.0), make_raw_row(1, 1, 2, "A", 2.0)])
    first_day_mtimes = get_file_mtimes(f"{warehouse.prices.path}/day=20240101")
    assert collect_sorted(load([make_raw_row(2, 0, 2, "A", 3.0)]), "date", "close") == [
        (day(1), 1.0),
        (day(2), 3.0),
    ]
    assert (
        first_day_mtimes
        and first_day_mtimes.items() <= get_file_mtimes(warehouse.root).items()
    )
    assert warehouse.prices.read_as_stored().schema == PRICES.schema


def test_daily_partitions_option_is_ignored_for_existing_monthly_table(
    spark, load, warehouse
):
    load([make_raw_row(1, 0, 1, "A", 1.0)])
    assert Warehouse(spark, warehouse.root, daily_partitions=True).prices.spec is PRICES


def test_feed_without_adj_close_nulls_stored_value_and_reclassifies_asset(
    load, warehouse
):
    load([make_raw_row(1, 0, 1, "A", 1.0, adj_close=9.0)])
    fact_df = load(
        [make_raw_row(1, 0, 1, "A", 2.0, source=None)],
        "CRYPTO",
        schemas.RAW_CANDLES,
        currency="EUR",
    )
    assert collect_sorted(fact_df, "close", "adj_close", "currency", "source") == [
        (2.0, None, "EUR", None)
    ]
    assert collect_sorted(warehouse.assets.read()) == [("A", "CRYPTO", None)]


def test_load_skips_unchanged_partitions_but_applies_updates_to_null(load, warehouse):
    january_rows = [make_raw_row(1, 0, 1, "A", 1.0), make_raw_row(1, 1, 2, "A", None)]
    load([*january_rows, make_raw_row(1, 2, 40, "A", 2.0)])
    mtimes_before = get_file_mtimes(f"{warehouse.prices.path}/month=202401")
    fact_df = load(
        [
            *january_rows,
            make_raw_row(2, 0, 40, "A", None),
            make_raw_row(2, 1, 70, "A", 3.0),
        ]
    )
    assert collect_sorted(fact_df, "date", "close") == [
        (day(1), 1.0),
        (day(2), None),
        (day(40), None),
        (day(70), 3.0),
    ]
    assert (
        mtimes_before
        and mtimes_before.items() <= get_file_mtimes(warehouse.root).items()
    )


def test_repeated_load_does_not_rewrite_table_files(load, warehouse):
    rows = [make_raw_row(1, 0, 1, "A", 1.0), make_raw_row(1, 1, 40, "B", NAN)]
    load(rows)
    mtimes_before = [get_file_mtimes(table.path) for table in warehouse.tables.values()]
    load(rows)
    assert [
        get_file_mtimes(table.path) for table in warehouse.tables.values()
    ] == mtimes_before


def test_stream_does_not_overwrite_batch_load_with_stale_row(
    spark, load, warehouse, tmp_path
):
    load([make_raw_row(100, 0, 1, "A", 100.0), make_raw_row(100, 1, 2, "A", 100.0)])
    save(
        tmp_path / "landing" / "late",
        [make_raw_row(5, 0, 1, "A", 5.0), make_raw_row(101, 0, 2, "A", 7.0)],
        schemas.RAW_PRICES,
    )
    fact_df = PriceUpsert(spark, str(tmp_path / "job"), warehouse.root).catch_up(
        str(tmp_path / "landing")
    )
    assert collect_sorted(fact_df, "date", "close") == [(day(1), 100.0), (day(2), 7.0)]


def test_load_handles_boundary_dates_and_ids(load):
    dates = ["0001-01-01", "1582-10-10", "9999-12-31"]
    batch_ids = [2**63 - 1, -(2**63)]
    rows = [
        make_raw_row(batch_id, -row_no, date, "A", float(batch_id > 0))
        for row_no, date in enumerate(dates)
        for batch_id in batch_ids
    ]
    assert collect_sorted(load(rows).selectExpr("string(date)", "close")) == [
        (date, 1.0) for date in dates
    ]


def test_invalid_key_rejects_entire_batch(spark, load, warehouse):
    rows = [
        make_raw_row(1, 0, 1, "A", 1.0),
        make_raw_row(2, 0, 1, "A", 2.0),
        make_raw_row(2, 1, 1, None, 2.0),
    ]
    rows += [make_raw_row(3, 0, 1, "B", 3.0), make_raw_row(3, 1, "2024", "B", 3.0)]
    assert collect_sorted(load(rows), "symbol", "close") == [("A", 1.0)]
    assert collect_sorted(warehouse.assets.read(), "symbol") == [("A",)]
    assert collect_sorted(
        spark.read.parquet(load_rejection_path(warehouse, "ETF"))
    ) == [(2, 1, 0), (3, 0, 1)]


def test_crash_before_fact_upsert_preserves_key_integrity_and_allows_retry(
    load, warehouse, monkeypatch
):
    load([make_raw_row(1, 0, 1, "A", 1.0)])
    rows = [make_raw_row(2, 0, 1, "B", 2.0)]
    original_upsert = KeyedTable.upsert

    def fail_on_fact_upsert(table, *args, **kwargs):
        if table.spec is PRICES:
            raise SystemError("made-up crash")
        return original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(KeyedTable, "upsert", fail_on_fact_upsert)
        load(rows)
    verify_keys(warehouse)
    assert collect_sorted(warehouse.assets.read(), "symbol") == [("A",), ("B",)]
    assert collect_sorted(warehouse.prices.read(), "symbol") == [("A",)]
    assert collect_sorted(load(rows), "symbol") == [("A",), ("B",)]


def test_dataset_without_fetch_ids_loads_as_single_batch(load):
    rows = [
        make_raw_row(0, 0, 1, "A", 1.0),
        make_raw_row(0, 0, 1, "A", 1.0),
        make_raw_row(0, 0, 2, "A", 2.0),
    ]
    assert collect_sorted(load(rows, schema=SCHEMA_WITHOUT_IDS), "date", "close") == [
        (day(1), 1.0),
        (day(2), 2.0),
    ]


@pytest.mark.parametrize(
    "other",
    [
        make_raw_row(0, 0, 1, "A", 2.0),
        make_raw_row(0, 0, "x", "A", 1.0),
        make_raw_row(0, 0, 1, None, 1.0),
    ],
)
def test_load_without_fetch_ids_fails_before_writing_on_conflict_or_invalid_key(
    load, warehouse, other
):
    with pytest.raises(KeyViolationError):
        load([make_raw_row(0, 0, 1, "A", 1.0), other], schema=SCHEMA_WITHOUT_IDS)
    assert not get_file_mtimes(warehouse.root)


def test_load_rejects_dataset_with_wrong_schema(load):
    with pytest.raises(HeaderError, match="close"):
        load([make_raw_row(1, 0, 1, "GOLD", 1.0)], schema=schemas.RAW_MACRO)


def test_load_assets_is_idempotent_and_does_not_create_price_table(
    spark, tmp_path, warehouse
):
    rows = [
        make_raw_row(2, 0, 1, "A", 1.0, source="later"),
        make_raw_row(1, 9, 2, "A", 1.0, source="earlier"),
    ]
    raw_path = save(tmp_path / "raw", rows, schemas.RAW_PRICES)
    for _ in range(2):
        assert collect_sorted(load_assets(spark, raw_path, warehouse.root, "ETF")) == [
            ("A", "ETF", "later")
        ]
    assert not warehouse.prices.exists()


def test_load_macro_does_not_create_asset_dimension(spark, tmp_path, warehouse):
    rows = [
        {**make_raw_row(1, 0, 1, "GOLD", 1.0), "symbol": None},
        make_raw_row(2, 0, 2, "GOLD", 2.0),
        make_raw_row(2, 1, 2, "X", 2.0, metric=None),
    ]
    fact_df = load_macro(
        spark, save(tmp_path / "raw", rows, schemas.RAW_MACRO), warehouse.root
    )
    assert collect_sorted(fact_df) == [(day(1), "GOLD", 1.0, "test")]
    assert not warehouse.assets.exists()
