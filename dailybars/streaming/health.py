"""Streaming jobs that monitor exchange feed failures without reading response payloads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailybars.functions import ColumnOrName
from dailybars.functions.dates import DAY, HOUR, seconds, time_bucket, utc_time
from dailybars.operators.merge import newest, union_by_name
from dailybars.runtime.scratch import materialize, persisted, release
from dailybars.schemas import BIGINT, INT, STRING, TIME, schema
from dailybars.sources.candles import has_failed
from dailybars.sources.keyed_table import TableSpec
from dailybars.streaming.job import StreamJob

RATE_LIMITED = 429
WINDOW_HOURS = 6
WEEK = 7 * DAY

# Duplicates of a response share its timestamp, so they always fall in the same partition.
API_CALLS = TableSpec(
    "calls",
    schema(response_id=BIGINT, fetched_at=TIME, product_id=STRING, http_status=INT),
    ("response_id",),
    "day",
    lambda: time_bucket("fetched_at", DAY),
)
HEALTH_WINDOWS = TableSpec(
    "feed_health",
    schema(
        span_start=TIME,
        n_responses=BIGINT,
        n_failed=BIGINT,
        n_rate_limited=BIGINT,
        n_products=BIGINT,
    ),
    ("span_start",),
    "day",
    lambda: time_bucket("span_start", DAY),
)
# An outage is stored in every week partition it overlaps, so new failures can match it regardless of when it began.
OUTAGES = TableSpec(
    "outages",
    schema(
        product_id=STRING,
        first_failure=TIME,
        last_failure=TIME,
        n_failures=BIGINT,
        week_no=BIGINT,
    ),
    ("product_id", "first_failure", "week_no"),
    "week",
    lambda: F.col("week_no"),
)


class FeedHealth(StreamJob):
    """Count calls, failures, rate-limited calls and distinct products over six-hour windows that slide hourly."""

    feeds = ("candle_payloads",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.calls = self.table(API_CALLS)
        self.output = self.table(HEALTH_WINDOWS)

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.select(*API_CALLS.schema.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = self.calls.insert_new(batch_df.distinct())
        # A window ends no later than the day after it starts.
        start_days = {day - offset for day in affected_days for offset in (0, 1)}
        calls_df = self.calls.read(
            {day + offset for day in start_days for offset in (0, 1)}
        )
        self.output.replace_partitions(
            aggregate_health_windows(calls_df).filter(
                HEALTH_WINDOWS.partition_value().isin(*start_days)
            )
        )


class OutageSessions(StreamJob):
    """Sessionize each product's failures into outages, with at most `max_pause` seconds between consecutive failures.

    Only outages near a micro-batch's failures for the same product are recomputed. If a late failure moves an outage's
    start or merges it into an earlier one, the row keyed by the old start remains as a tombstone with 0 failures.
    """

    feeds = ("candle_payloads",)

    def __init__(self, spark: SparkSession, folder: str, max_pause: int = 600):
        super().__init__(spark, folder)
        self.max_pause = max_pause
        self.failures = self.table(API_CALLS)
        self.output = self.table(OUTAGES)

    def read(self) -> DataFrame:
        is_first_week = F.col("week_no") == time_bucket("first_failure", WEEK)
        return (
            self.output.read()
            .filter(is_first_week & (F.col("n_failures") > 0))
            .drop("week_no")
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.filter(has_failed()).select(*API_CALLS.schema.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.failures.insert_new(batch_df.distinct()):
            return
        self.output.begin_write()
        fetched_at = F.col("fetched_at")
        max_gap = seconds(self.max_pause)
        affected_days_df = materialize(
            batch_df.select(
                "product_id",
                _explode_time_buckets(
                    fetched_at - max_gap, fetched_at + max_gap, DAY, "day"
                ),
            ).distinct()
        )
        stored_df = materialize(self._stored_outages(affected_days_df))
        recomputed_df = outages(
            self._failures_around(affected_days_df, stored_df), self.max_pause
        )
        latest_df = newest(
            union_by_name(
                [recomputed_df, stored_df.withColumn("n_failures", F.lit(0))]
            ),
            OUTAGES.keys[:2],
            ["n_failures"],
        )
        with persisted(
            latest_df.select(
                "*",
                _explode_time_buckets("first_failure", "last_failure", WEEK, "week_no"),
            )
        ) as updates_df:
            self.output.upsert(updates_df)
        release(affected_days_df, stored_df)

    def _stored_outages(self, affected_days_df: DataFrame) -> DataFrame:
        """Return stored outages that overlap each product's affected days, reading only the matching weeks."""
        weeks_df = affected_days_df.withColumn(
            "week_no", F.floor(F.col("day") * DAY / WEEK)
        )
        stored_df = self.output.read(self.output.partitions_of(weeks_df)).filter(
            F.col("n_failures") > 0
        )
        overlaps_day = F.col("day").between(
            time_bucket("first_failure", DAY), time_bucket("last_failure", DAY)
        )
        return (
            stored_df.join(weeks_df, ["product_id", "week_no"])
            .filter(overlaps_day)
            .drop("week_no", "day")
            .distinct()
        )

    def _failures_around(
        self, affected_days_df: DataFrame, outages_df: DataFrame
    ) -> DataFrame:
        """Return each product's failures on its affected days or within the given outages, reading only those days."""
        ranges_df = union_by_name(
            [
                affected_days_df,
                outages_df.select(
                    "*",
                    _explode_time_buckets("first_failure", "last_failure", DAY, "day"),
                ),
            ]
        )
        failures_df = self.failures.read(
            [row.day for row in ranges_df.select("day").distinct().collect()]
        )
        fetched_at = F.col("fetched_at")
        same_product_day = (failures_df.product_id == ranges_df.product_id) & (
            time_bucket(fetched_at, DAY) == ranges_df.day
        )
        in_range = ranges_df.first_failure.isNull() | fetched_at.between(
            ranges_df.first_failure, ranges_df.last_failure
        )
        return failures_df.join(ranges_df, same_product_day & in_range, "left_semi")


def aggregate_health_windows(calls_df: DataFrame) -> DataFrame:
    """Count deduplicated calls per non-empty sliding window, pre-aggregating by hour before the window fan-out."""
    hourly_df = calls_df.groupBy(
        "product_id", time_bucket("fetched_at", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("n_responses"),
        F.count_if(has_failed()).alias("n_failed"),
        F.count_if(F.col("http_status") == RATE_LIMITED).alias("n_rate_limited"),
    )
    sliding_window = F.window(
        utc_time(F.col("hour") * HOUR), f"{WINDOW_HOURS} hours", "1 hour"
    )
    windowed_df = hourly_df.groupBy(sliding_window).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_responses", "n_failed", "n_rate_limited")
        ),
        F.count_distinct("product_id").alias("n_products"),
    )
    return windowed_df.withColumn("span_start", F.col("window.start")).select(
        *HEALTH_WINDOWS.schema.names
    )


def outages(failures_df: DataFrame, max_pause: int) -> DataFrame:
    """Sessionize deduplicated failures into outages.

    Failures in the same `max_pause`-second bucket always belong to the same outage. Pre-aggregating them bounds
    the window function's input by elapsed time, regardless of how often a product fails.
    """
    buckets_df = failures_df.groupBy(
        "product_id", time_bucket("fetched_at", max_pause).alias("slot")
    ).agg(
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
        F.count("*").alias("n"),
    )
    product_window = Window.partitionBy("product_id").orderBy("slot")
    flagged_df = buckets_df.withColumn(
        "begins",
        F.col("first") - F.lag("last").over(product_window) > seconds(max_pause),
    )
    sessionized_df = flagged_df.withColumn(
        "outage_no", F.count_if("begins").over(product_window)
    )
    outages_df = sessionized_df.groupBy("product_id", "outage_no").agg(
        F.min("first").alias("first_failure"),
        F.max("last").alias("last_failure"),
        F.sum("n").alias("n_failures"),
    )
    return outages_df.drop("outage_no")


def _explode_time_buckets(
    start: ColumnOrName, end: ColumnOrName, bucket_seconds: int, alias: str
) -> Column:
    """Generate one row per time bucket from `start` to `end`, inclusive."""
    return F.explode(
        F.sequence(time_bucket(start, bucket_seconds), time_bucket(end, bucket_seconds))
    ).alias(alias)
