"""Utilities for running streaming jobs and reading input tables incrementally."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthline.schemas import TABLES
from hearthline.session import get_fixed_partition_count, settings
from hearthline.sources.files import join_path
from hearthline.sources.tables import (
    DeliveryTable,
    UpsertTable,
    read_table,
    get_table_path,
)
from hearthline.sources.workspace import scratch_scope

REPLAY_BATCHES = 3
FILES_PER_BATCH = 1000
SMALL_STATE_PARTITIONS = 2

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch sink and a reader for its output.

    The checkpoint is stored in ``folder``, so restarting the job resumes it. Spark may then
    replay the last batch to ``sink`` with the same batch ID. ``own_settings`` overrides the
    session configuration for this job only.
    """

    stream: DataFrame
    folder: str
    name: str
    sink: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    own_settings: Mapping[str, str] = field(default_factory=dict)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the sink, then clean up any scratch tables it created."""
        with scratch_scope(batch_df.sparkSession):
            self.sink(batch_df, batch_id)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="10 seconds"``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.write_batch
        )
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoints", self.name)
        )
        # A query captures the session configuration when it starts.
        with _START_LOCK, settings(self.stream.sparkSession, self.own_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def build_upsert_job(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    name: str,
    large_state: bool = False,
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregate into a table.

    Each state partition writes files in every batch, so state is spread over all cores only when
    ``large_state`` is set. In that case it is stored in RocksDB instead of executor memory.
    """
    spark = aggregated_df.sparkSession
    num_partitions = (
        get_fixed_partition_count(spark) if large_state else SMALL_STATE_PARTITIONS
    )
    state_store_conf = ROCKSDB_STATE_CONF if large_state else {}
    job_conf = {"spark.sql.shuffle.partitions": str(num_partitions), **state_store_conf}
    table = UpsertTable(
        DeliveryTable(spark, join_path(folder, name), aggregated_df.schema), keys
    )
    return StreamJob(
        aggregated_df, folder, name, table.write, table.read, "update", job_conf
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using an input table's schema."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream an input table in about ``num_batches`` batches of whole files (more if it is large).

    The table is read in place, so a resumed job reads exactly the files added since it stopped.
    """
    num_files = len(read_table(spark, data_dir, table_name).inputFiles())
    files_per_batch = min(max(math.ceil(num_files / num_batches), 1), FILES_PER_BATCH)
    # Spark needs a glob pattern to stream a single file; the same pattern also matches a folder.
    return read_parquet_stream(
        spark,
        get_table_path(data_dir, "{" + table_name + "}"),
        table_name,
        files_per_batch,
    )
