"""Base class for streaming jobs, providing file sources, checkpointing and a quarantine for invalid rows."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dailybars.operators.merge import union_by_name
from dailybars.runtime import folders
from dailybars.schemas import FEED_TABLES
from dailybars.sources.datasets import publish
from dailybars.sources.keyed_table import KeyedTable, TableSpec


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and quarantine in `folder` and resumes from it on restart."""

    feeds: tuple[str, ...]
    """Names of the input feeds, as declared in `FEED_TABLES`."""

    output: KeyedTable
    """The output table that the job maintains."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.quarantine_path = folders.join(folder, "quarantine")
        self._own_tables: list[KeyedTable] = []

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables. A failed micro-batch is retried with the same rows."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations, which Spark can push down to the file scans."""
        return union_by_name(streams)

    def start(
        self, *landing_dirs: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, reading one landing directory per feed.

        `every` is the trigger interval (e.g. '1 minute'). If omitted, the query processes all available data and stops.
        """
        options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        if max_files:
            options["maxFilesPerTrigger"] = str(max_files)
        streams = [
            self.spark.readStream.schema(FEED_TABLES[feed])
            .options(**options)
            .parquet(str(landing_dir))
            for feed, landing_dir in zip(self.feeds, landing_dirs, strict=True)
        ]
        for table in self._own_tables:
            table.create()
        writer = self.prepare(*streams).writeStream.foreachBatch(self.absorb)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", folders.join(self.folder, "checkpoint")
        ).start()

    def catch_up(self, *landing_dirs: str, max_files: int | None = None) -> DataFrame:
        """Process all available files, stop, and return the stored output."""
        self.start(*landing_dirs, max_files=max_files).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the output table."""
        return self.output.read()

    def table(self, spec: TableSpec) -> KeyedTable:
        """Register a table stored in the job's own directory."""
        return self.writes(KeyedTable(self.spark, self.folder, spec))

    def writes(self, table: KeyedTable) -> KeyedTable:
        """Register a table that the job writes to. It is created at startup if it does not exist."""
        self._own_tables.append(table)
        return table

    def quarantine(self, invalid_df: DataFrame, batch_id: int) -> None:
        """Quarantine a micro-batch's invalid rows, overwriting any left by a failed attempt."""
        publish(invalid_df, folders.join(self.quarantine_path, f"increment={batch_id}"))
