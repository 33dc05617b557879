"""Exactly-once micro-batch processing from a landing folder into the warehouse.

The jobs keep their state in warehouse tables rather than Spark's state store. They must not drop
late rows, so no watermark could ever expire that state. Storing it in tables also makes it
queryable, and updates run as joins that Spark can rebalance when keys are skewed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starvault.marts.publish import vault_transaction
from starvault.plans.maintenance import compact_tables
from starvault.schemas import Table
from starvault.sources.exports import (
    STREAM_READ_OPTIONS,
    read_export_stream,
    numbered_lines,
)
from starvault.sources.warehouse import Transaction, Warehouse
from starvault.vault.load import create_tables


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of ``source`` rows to its ``outputs`` atomically.

    ``prepare`` holds the row-level transformations. It is part of the streaming plan, so Spark
    can prune unused columns; ``apply`` receives its output one micro-batch at a time.
    """

    name: str
    source: Table
    outputs: Sequence[Table]
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Transaction, DataFrame], None]

    def start(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming the files under ``landing_dir``, resuming from the last checkpoint.

        With a ``trigger_interval`` such as ``"30 minutes"`` the query keeps running; without one
        it stops after processing all available files.
        """
        with warehouse.transaction() as txn:
            create_tables(txn, *self.outputs)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self._follow(warehouse.spark, landing_dir)
            .writeStream.foreachBatch(partial(self.commit, warehouse))
            .option("checkpointLocation", f"{warehouse.root}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, warehouse: Warehouse, landing_dir: str) -> None:
        """Process all available files, then stop."""
        self.start(warehouse, landing_dir).awaitTermination()

    def commit(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently, skipping a committed batch that is replayed after a crash."""
        batch_id_key = f"stream:{self.name}"
        with vault_transaction(warehouse) as txn:
            last_committed_id = txn.properties.get(batch_id_key, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"the checkpoint of {self.name} is at micro-batch {batch_id}, but the warehouse"
                    f" is at {last_committed_id}; restore them from the same backup"
                )
            if batch_id > last_committed_id:
                self._process(txn, batch_df)
                txn.properties[batch_id_key] = batch_id
        compact_tables(warehouse, self.outputs)

    def _follow(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        reader = spark.readStream.schema(self.source.schema).options(
            **STREAM_READ_OPTIONS
        )
        return self.prepare(reader.parquet(landing_dir))

    def _process(self, txn: Transaction, batch_df: DataFrame) -> None:
        self.apply(txn, batch_df)


class CsvStreamJob(StreamJob):
    """A streaming job that reads export lines from raw CSV files instead of Parquet.

    Line numbering requires a complete micro-batch, so ``prepare`` runs inside ``foreachBatch``.
    """

    def _follow(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        return read_export_stream(spark, landing_dir)

    def _process(self, txn: Transaction, batch_df: DataFrame) -> None:
        with numbered_lines(batch_df) as lines_df:
            self.apply(txn, self.prepare(lines_df))
