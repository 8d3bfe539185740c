"""Source, output folder and trigger handling shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.sources.files import join
from tripmart.sources.inputs import Inputs
from tripmart.sources.monthly_files import read_micro_batch
from tripmart.sources.scratch import resolve_output_folder
from tripmart.sources.table_folder import TableFolder


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    By default, the query processes all available files and stops. With ``every`` set, such as ``"1 minute"``, it
    polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 10_000
    every: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob(TableFolder):
    """The tables and checkpoint of a streaming job, stored under ``<output_dir>/<name>``."""

    def __init__(
        self, name: str, inputs: Inputs, output_dir: str | None, trigger: Pace
    ) -> None:
        super().__init__(
            inputs.spark, join(resolve_output_folder(inputs.spark, output_dir), name)
        )
        self.inputs = inputs
        self._pace = trigger

    def arrivals(self, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return self.inputs.stream(table_name, self._pace.files_per_batch)

    def has_merged(self, batch_id: int) -> bool:
        """Return whether the last ``rewrite`` committed this ``batch_id``. Spark may replay a batch on restart."""
        return batch_id == self.journal.notes.get("batch_id")

    def run_on_trips(
        self,
        transform: Callable[[DataFrame], DataFrame],
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``run`` on the raw trips, applying a row-wise ``transform``. Monthly files may differ in schema."""
        paths_df = self.inputs.stream_monthly_paths(self._pace.files_per_batch)
        if paths_df is None:
            self.run(transform(self.arrivals("raw_trips")), process_batch)
        else:
            self.run(
                paths_df,
                lambda batch, batch_id: process_batch(
                    transform(read_micro_batch(batch)), batch_id
                ),
            )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch to ``process_batch``, resuming from the last checkpoint."""
        self.resume()
        trigger_options = (
            {"processingTime": self._pace.every}
            if self._pace.every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            **trigger_options
        )
        query = writer.option("checkpointLocation", self.root / "_checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
