"""Shared runtime for streaming jobs: a file source, a workspace directory, and two exactly-once sinks.

No job sets a watermark, because late data must never be dropped. State is therefore stored in RocksDB
on executor disks, backed by the checkpoint, and each micro-batch only accesses the keys it contains.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.schemas import Table
from orderloom.session import is_local, session_settings, get_shuffle_partitions
from orderloom.sources.files import Location
from orderloom.sources.store import Release, TableStore

# Caps the micro-batch size, which also limits how much data a hot key can send to a single task.
BYTES_PER_BATCH = 8 << 30

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of ``table``."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    if Location(spark, path).is_file():
        # The file source treats a plain path as a directory, so pass the file as a single-entry glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return spark.readStream.schema(table.ddl).options(**rate_limit).parquet(path)


@dataclass(frozen=True)
class StreamWorkspace:
    """Shared directory for a job's tables and checkpoints. Restart a job with the same root to resume it.

    With an ``interval`` such as ``'1 minute'``, the job keeps running. Without one, it processes the
    available data and stops. Each job needs its own workspace.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/tables")

    def append(self, log_table: Table, df: DataFrame) -> StreamingQuery:
        """Append ``df`` to a log table using Spark's file sink, which commits each batch exactly once."""
        writer = (
            log_table.conform(df)
            .writeStream.format("parquet")
            .option("path", self._log_path(log_table))
        )
        return self._start(log_table.name, writer)

    def read_log(self, log_table: Table) -> DataFrame:
        return self.spark.read.schema(log_table.ddl).parquet(self._log_path(log_table))

    def maintain(
        self,
        table: Table,
        df: DataFrame,
        update_fn: Callable[[Release, DataFrame], None],
    ) -> StreamingQuery:
        """Call ``update_fn`` on each micro-batch of new or changed rows, committing one release per batch.

        The release records the batch ID, so writes stay idempotent when Spark replays a batch.
        """

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = TableStore(batch_df.sparkSession, self.store.root)
            # Spark 4.1 cannot cache a batch that still reports an output ordering; coalesce clears it.
            batch_df = batch_df.coalesce(
                get_shuffle_partitions(batch_df.sparkSession)
            ).persist()
            try:
                # Evaluate replayed batches too, because stateful operators only advance when the batch is computed.
                if batch_df.count() and batch_id > store.snapshot().manifest.get(
                    "batch_id", -1
                ):
                    with store.release() as release:
                        update_fn(release, batch_df)
                        release.manifest["batch_id"] = batch_id
            finally:
                batch_df.unpersist()

        return self._start(
            table.name, df.writeStream.outputMode("update").foreachBatch(apply_batch)
        )

    def upsert(self, table: Table, df: DataFrame) -> StreamingQuery:
        """Upsert a streaming aggregate into ``table``. The aggregate must be grouped by the table's key."""
        return self.maintain(
            table, df, lambda release, batch_df: release.upsert(table, batch_df)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a maintained table as of the last committed batch, or an empty DataFrame if there is none."""
        return self.store.read_or_empty(table)

    def _log_path(self, log_table: Table) -> str:
        return f"{self.root}/logs/{log_table.name}"

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # Each partition opens its own state stores, and local mode gains nothing from more partitions than cores.
        n_partitions = get_shuffle_partitions(self.spark)
        if is_local(self.spark):
            n_partitions = min(n_partitions, self.spark.sparkContext.defaultParallelism)
        with session_settings(
            self.spark,
            {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)},
        ):
            return (
                writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
            )


def await_termination(queries: list[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the rest and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
