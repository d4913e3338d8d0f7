"""Base class for streaming jobs, handling startup, checkpoint recovery and exactly-once writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from filmloom.location import Location
from filmloom.operators.picking import first_per_key
from filmloom.session import is_local
from filmloom.sources.versioned import VersionedTable

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_START_LOCK = threading.Lock()


class LiveTable(ABC):
    """A table stored in `folder` and updated incrementally by a streaming query.

    The directory also holds the query's checkpoint, so a restart resumes after the last completed micro-batch.
    A retried micro-batch rewrites the same version, so no rows are lost or duplicated.
    """

    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = VersionedTable(spark, f"{folder}/table", self.keys)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. It runs in update mode, so aggregations emit only each batch's updated keys."""

    def store(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of changes to the table."""
        self.table.upsert(batch_df, version)

    def new_firsts(
        self, df: DataFrame, order_by: Sequence[str], version: int
    ) -> DataFrame:
        """Return the batch's first row per key, if the key is new or the row sorts before the stored one.

        Only the key and ordering columns are read from the table.
        """
        deduped_df = first_per_key(df, self.keys, order_by)
        if self.table.latest_version(before=version) is None:
            return deduped_df
        existing_df = self.table.read(before=version).select(
            *self.keys, struct(*order_by).alias("_known")
        )
        is_new_or_earlier = isnull("_known") | (struct(*order_by) < col("_known"))
        return (
            deduped_df.join(existing_df, list(self.keys), "left")
            .filter(is_new_or_earlier)
            .drop("_known")
        )

    def with_earlier_rows(self, df: DataFrame, version: int) -> DataFrame:
        """Union `df` with the table's contents prior to `version`."""
        if self.table.latest_version(before=version) is None:
            return df
        return self.table.read(before=version).select(*df.columns).union(df)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch. Safe for other applications while the stream runs."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the streaming query, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            # Version 0 is reserved for the table's initial state, before the first micro-batch.
            .foreachBatch(lambda batch_df, batch_id: self.store(batch_df, batch_id + 1))
        )
        with _temporary_conf_defaults(self.spark, self._default_settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def _default_settings(self) -> dict[str, str]:
        # State is never evicted, so it needs a disk-backed state store with changelog checkpointing.
        settings = {
            "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if is_local(self.spark):
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        if Location(self.spark, self.folder).uri.startswith("file:"):
            # On a mounted file system, the default checkpoint file manager spawns a process for every rename.
            manager = f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            settings["spark.sql.streaming.checkpointFileManagerClass"] = manager
        return settings


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys, only for as long as a starting query needs to copy the session config."""
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
