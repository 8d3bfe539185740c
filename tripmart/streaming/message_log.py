"""Deduplicate redelivered messages across batches, with no time limit.

``dropDuplicates`` would keep every id in executor state indefinitely. A redelivery is an exact copy with the same
``received_at``, so ids are stored in a table partitioned by date, and each batch reads only the dates it contains.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tripmart.sources.schemas import BIGINT, DATE, struct
from tripmart.sources.table_folder import Table, TableFolder

RECEIVED_DATE_EXPR = "CAST(received_at AS DATE) AS received_date"


class MessageLog:
    """A log of the messages a job has processed: their message ids, batch ids and any ``extra_fields``."""

    def __init__(self, folder: TableFolder, *extra_fields: StructField) -> None:
        self._folder = folder
        schema = struct(
            *extra_fields, message_id=BIGINT, received_date=DATE, batch_id=BIGINT
        )
        self._table = Table(
            "seen_messages", schema, partition_by=("received_date", "batch_id")
        )

    def days_of(self, messages_df: DataFrame) -> list[date]:
        """Return the distinct dates on which the messages were received."""
        return self._table.partitions_of(messages_df)

    def before(self, batch_id: int, days: Collection[date]) -> DataFrame:
        """Return messages logged by earlier batches for the given days. A retried batch does not see its own writes."""
        return (
            self._folder.read(self._table, days)
            .where(f"batch_id < {batch_id}")
            .drop("batch_id")
        )

    def marked(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Add an ``is_new`` flag to a batch's deduplicated messages."""
        # Semi-joining the log to the batch first lets Spark broadcast a small batch instead of shuffling the log.
        seen_df = self.before(batch_id, self.days_of(messages_df)).join(
            messages_df, "message_id", "left_semi"
        )
        duplicates_df = seen_df.selectExpr("message_id", "false AS is_new")
        return messages_df.join(duplicates_df, "message_id", "left").fillna(
            True, ["is_new"]
        )

    def add(self, new_df: DataFrame, batch_id: int) -> None:
        """Log a batch's new messages, overwriting any written by an earlier attempt of the same batch."""
        self._folder.put(
            self._table,
            new_df.hint("rebalance", "received_date").withColumn(
                "batch_id", F.lit(batch_id)
            ),
        )


def deduplicate_messages(batch: DataFrame) -> DataFrame:
    """Return one row per message, with its number of occurrences in the batch as ``copies``."""
    return batch.groupBy(*batch.columns).agg(F.count("*").alias("copies"))
