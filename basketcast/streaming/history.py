"""Build the purchase history from separate streams of order headers and order lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcast.operators.history import order_history
from basketcast.sources.batched import AppendTable
from basketcast.sources.schemas import ORDER_HEADERS, ORDER_LINES
from basketcast.sources.workspace import materialize
from basketcast.streaming.job import StreamJob

_HISTORY = StructType([*ORDER_HEADERS, *ORDER_LINES[1:]])


class OrderHistoryStream(StreamJob):
    """Append each order line to the history as soon as both it and its header have arrived.

    Either may arrive first, with unbounded delay, so a stream-stream join would have to keep every
    line in state indefinitely. Since an order has only one header, a line never matches twice, and
    this job only needs to buffer headers and unmatched lines. Each micro-batch joins new lines to
    stored headers and new headers to buffered lines. Compaction evicts matched lines from the buffer.
    """

    sources = ("order_headers", "prior_lines")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = AppendTable(spark, f"{folder}/history", _HISTORY)
        self.headers = AppendTable(spark, f"{folder}/headers", ORDER_HEADERS)
        self.waiting = AppendTable(
            spark, f"{folder}/waiting", ORDER_LINES, self._unmatched
        )

    def prepare(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        return headers.withColumn("is_header", F.lit(True)).unionByName(
            lines.withColumn("is_header", F.lit(False)), allowMissingColumns=True
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.headers.append(batch_df.where("is_header"), batch_id)
        new_headers = self.headers.read_batch(batch_id)
        buffered_lines = self.waiting.read(matching=new_headers.select("order_id"))
        new_lines = batch_df.where(~F.col("is_header")).select(*ORDER_LINES.names)
        # Filters and projections are not pushed down to a micro-batch's files, so each of the four
        # passes would rescan both streams. DISK_ONLY keeps large batches from using task memory.
        new_lines.persist(StorageLevel.DISK_ONLY)
        try:
            matched_headers = materialize(
                self.headers.read(matching=new_lines.select("order_id")), "headers"
            )
            matched_lines = order_history(matched_headers, new_lines)
            self.history.append(
                order_history(new_headers, buffered_lines).unionByName(matched_lines),
                batch_id,
            )
            self.waiting.append(
                new_lines.join(matched_headers, "order_id", "left_anti"), batch_id
            )
        finally:
            new_lines.unpersist()

    def read(self) -> DataFrame:
        return self.history.read()

    def waiting_lines(self) -> DataFrame:
        """Return the order lines whose header has not arrived yet."""
        return self._unmatched(self.waiting.read())

    def _unmatched(self, lines: DataFrame) -> DataFrame:
        headers = self.headers.read(matching=lines.select("order_id"))
        return lines.join(headers, "order_id", "left_anti")
