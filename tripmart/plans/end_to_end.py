"""Resumable end-to-end pipeline from raw files to CSV results."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.cleaning.clean_files import CleanFiles, clean_inputs
from tripmart.exports.results import RESULTS_FOLDER, export_results
from tripmart.sources.files import Folder, join
from tripmart.sources.inputs import LOOKUP_TABLES, Inputs
from tripmart.sources.journal import Journal
from tripmart.sources.schemas import BIGINT, INT, TEXT, struct
from tripmart.sources.scratch import create_local_table, resolve_output_folder
from tripmart.warehouse.load import load_clean_files
from tripmart.warehouse.star import Star
from tripmart.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

# Stages in execution order, mapped to the input tables they read.
STAGES = {"clean": ("raw_trips",), "load": LOOKUP_TABLES, "export": ()}

STAGE_COUNTS_SCHEMA = struct(
    stage_number=INT, stage=TEXT, rows_in=BIGINT, rows_out=BIGINT
)


def run_end_to_end(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    stages: Collection[str] = tuple(STAGES),
    strict: bool = False,
    redo: bool = False,
) -> DataFrame:
    """Run the selected ``stages`` (clean, load and export by default) and return their input and output row counts.

    Unless ``redo`` is set, a completed stage is skipped as long as its inputs and outputs are unchanged.
    An interrupted run therefore resumes at the stage where it stopped.
    """
    if unknown_stages := sorted(set(stages).difference(STAGES)):
        raise ValueError(f"Unknown stages {unknown_stages}; choose from {list(STAGES)}")
    inputs = Inputs.of(spark, source)
    inputs.require(*(table for stage in stages for table in STAGES[stage]))
    run = _PipelineRun(inputs, resolve_output_folder(spark, output_dir), strict)
    journal = Journal(spark, run.output_dir)

    stage_counts = []
    for stage_number, stage in enumerate(STAGES, 1):
        if stage not in stages:
            continue
        input_version = inputs.stamp(*STAGES[stage])
        if not redo and journal.notes.get(stage, {}).get("state") == run.state(
            stage, input_version
        ):
            log.info("Keeping the finished stage %s", stage)
        else:
            journal.update(**{stage: {}})
            row_counts = run.perform(stage)
            journal.update(
                **{
                    stage: {
                        "rows": row_counts,
                        "state": run.state(stage, input_version),
                    }
                }
            )
        stage_counts.append((stage_number, stage, *journal.notes[stage]["rows"]))
    return create_local_table(spark, stage_counts, STAGE_COUNTS_SCHEMA)


@dataclass(frozen=True)
class _PipelineRun:
    inputs: Inputs
    output_dir: str
    strict: bool

    def perform(self, stage: str) -> tuple[int, int]:
        """Run a stage and return its input and output row counts."""
        return {"clean": self._clean, "load": self._load, "export": self._export}[
            stage
        ]()

    def state(self, stage: str, input_version: int) -> dict[str, object]:
        """Return a stage's settings and the versions of its inputs and outputs."""
        spark = self.inputs.spark
        clean_version = CleanFiles(spark, self.output_dir).journal.version
        warehouse_version = Warehouse(spark, self.output_dir).journal.version
        if stage == "clean":
            return {
                "deliveries": input_version,
                "period": str(self.inputs.period),
                "clean": clean_version,
            }
        if stage == "load":
            return {
                "deliveries": input_version,
                "strict": self.strict,
                "clean": clean_version,
                "warehouse": warehouse_version,
            }
        results_folder = Folder(spark, join(self.output_dir, RESULTS_FOLDER))
        return {
            "warehouse": warehouse_version,
            "results": {
                name: results_folder.size(name) for name in results_folder.names()
            },
        }

    def _clean(self) -> tuple[int, int]:
        files = clean_inputs(self.inputs, self.output_dir).files.values()
        return sum(file["rows_before"] for file in files), sum(
            file["rows_after"] for file in files
        )

    def _load(self) -> tuple[int, int]:
        warehouse = load_clean_files(self.inputs, self.output_dir, self.strict)
        rejected_count = sum(entry["rejected"] for entry in warehouse.ledger.values())
        return warehouse.fact_count + rejected_count, warehouse.fact_count

    def _export(self) -> tuple[int, int]:
        warehouse = Warehouse.open(self.inputs.spark, self.output_dir)
        files = export_results(
            Star.from_warehouse(warehouse), self.output_dir
        ).collect()
        return warehouse.fact_count, sum(file.row_count for file in files)
