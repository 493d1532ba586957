"""Run micro-batch jobs on file streams, and replay stored tables as file streams.

Every job in this package processes one micro-batch, skips rows that its tables already contain, and
ends in a single commit. Reprocessing a batch after a failure is therefore idempotent. Rows may arrive
arbitrarily late, so no watermark could bound the state; it is stored in Parquet rather than in
executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shapegrid.runtime import scratch_scope
from shapegrid.sources.folders import Folder
from shapegrid.sources.store import Store
from shapegrid.sources.text import with_file_metadata, write_lines


@dataclass(frozen=True)
class IdempotentBatchWriter:
    """Appends the result of ``produce`` for each batch to a table, for output that has no deduplication key.

    The batch id is committed together with the rows, so a redelivered batch is skipped.
    """

    store: Store
    table: str
    produce: Callable[[DataFrame], DataFrame]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.notes.get("last_batch", -1):
            segment = self.store.stage(self.produce(batch), self.table)
            self.store.commit(
                append={self.table: segment}, notes={"last_batch": batch_id}
            )


BatchJob = Callable[[DataFrame], None] | IdempotentBatchWriter


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files in ``input_dir`` and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def read_text_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream ``file_path, file_name, line`` from text files in ``input_dir`` and its subdirectories."""
    return with_file_metadata(
        spark.readStream.option("recursiveFileLookup", True).text(input_dir)
    )


def start(
    stream: DataFrame, job: BatchJob, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Run ``job`` at a trigger ``interval`` such as ``"1 minute"``, or by default process available input and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            if isinstance(job, IdempotentBatchWriter):
                job(batch, batch_id)
            else:
                job(batch)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


class ReplaySource:
    """A table partitioned by the integer expression ``by``, whose partitions are moved into ``inbox`` in order.

    With ``text``, the rows must be ``file_name, line_no, line`` and are written as text; otherwise as Parquet.
    """

    def __init__(self, rows: DataFrame, path: str, by: str, text: bool = False) -> None:
        spark = rows.sparkSession
        self._folder = Folder(spark, path)
        self.inbox = self._folder.make("inbox")
        deliveries = rows.selectExpr("*", f"{by} AS delivery")
        if text:
            write_lines(deliveries, self._folder / "waiting", folders=["delivery"])
        else:
            deliveries.write.partitionBy("delivery").parquet(self._folder / "waiting")
        self.stream = (
            read_text_stream(spark, self.inbox)
            if text
            else read_parquet_stream(spark, self.inbox, rows.schema)
        )

    def waiting(self) -> list[str]:
        partitions = [
            name
            for name in self._folder.names("waiting")
            if name.startswith("delivery=")
        ]
        return sorted(partitions, key=lambda name: int(name.partition("=")[2]))

    def deliver(self, partition: str) -> None:
        self._folder.move(f"waiting/{partition}", f"inbox/{partition}")


def replay(
    sources: Sequence[ReplaySource],
    job: BatchJob,
    checkpoint: str,
    stream: DataFrame | None = None,
) -> None:
    """Deliver one partition per source at a time, restarting the job from its checkpoint as a scheduler would.

    With multiple sources, pass their combined stream as ``stream``.
    """
    for partitions in list(zip_longest(*(source.waiting() for source in sources))):
        for source, partition in zip(sources, partitions, strict=True):
            if partition:
                source.deliver(partition)
        start(
            sources[0].stream if stream is None else stream, job, checkpoint
        ).awaitTermination()
