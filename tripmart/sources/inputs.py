"""Discovery and reading of the tables in the input folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tripmart.period import DEFAULT_PERIOD, Period
from tripmart.sources.code_lists import STANDARD_CODE_LISTS
from tripmart.sources.csv_files import read_zone_csv
from tripmart.sources.files import Folder, join, literal
from tripmart.sources.monthly_files import (
    MONTHLY_FILE_REGEX,
    read_monthly_files,
    stream_monthly_paths,
)
from tripmart.sources.schemas import INPUT_SCHEMAS
from tripmart.sources.scratch import create_local_table

LOOKUP_TABLES = ("zone_lookup", "payment_codes", "vendor_codes")


class MissingInputsError(FileNotFoundError):
    """Raised when inputs are missing. Lists all of them so they can be fixed at once."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(f"{len(missing)} input(s) not found: {', '.join(missing)}")
        self.missing = list(missing)


class Inputs:
    """The tables in an input folder, and the pickup period that cleaning filters them to.

    Each table is a Parquet file or folder named ``<table>.parquet``. A folder of files in their original
    published layout is also supported:

    * without ``raw_trips.parquet``, trips are read from the files whose names end in ``YYYY-MM.parquet``, and
      missing code lists fall back to the standard ones;
    * without ``zone_lookup.parquet``, zones are read from the single file whose name ends in ``zone_lookup.csv``.

    ``zone_csv`` overrides the path of the zone lookup file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Period = DEFAULT_PERIOD,
        zone_csv: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.period = period
        self._zone_csv = zone_csv and str(zone_csv)
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: str | Inputs) -> Inputs:
        """Return ``source`` if it is already an ``Inputs``; otherwise open it as a folder with the default period."""
        return source if isinstance(source, Inputs) else cls(spark, source)

    def table(self, name: str) -> DataFrame:
        """Return an input table with its declared schema."""
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def addressed_trips(self) -> DataFrame:
        """Return the raw trips with the ``file_path`` and ``row_index`` metadata columns."""
        metadata_columns = ["_metadata.file_path", "_metadata.row_index"]
        if self._monthly_files:
            return read_monthly_files(
                self.spark, self.paths("raw_trips"), *metadata_columns
            )
        return self.table("raw_trips").select("*", *metadata_columns)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a Parquet file stream with its declared schema."""
        self.require(name)
        # The file stream source requires a folder or a glob. As a glob, the table name also matches a single file.
        glob_pattern = join(literal(self.folder.path), f"{name}[.]parquet")
        return (
            self._stream_reader(files_per_batch)
            .schema(INPUT_SCHEMAS[name])
            .parquet(glob_pattern)
        )

    def stream_monthly_paths(self, files_per_batch: int) -> DataFrame | None:
        """Stream the paths of monthly files as they arrive, or return None if the trips are a single table."""
        if not self._monthly_files:
            return None
        return stream_monthly_paths(
            self._stream_reader(files_per_batch), self.folder.path
        )

    def paths(self, name: str) -> list[str]:
        """Return the source paths of a table, or an empty list if it falls back to a standard code list."""
        if name == "zone_lookup" and self._zone_csv:
            return [self._zone_csv]
        if f"{name}.parquet" not in self._entries:
            zone_files = [
                entry for entry in self._entries if entry.endswith("zone_lookup.csv")
            ]
            if name == "zone_lookup" and len(zone_files) > 1:
                raise ValueError(
                    f"{self.folder.path} has several zone files; name one of {', '.join(zone_files)}"
                )
            if name == "zone_lookup" and zone_files:
                return [self.folder / zone_files[0]]
            if name == "raw_trips" and self._monthly_files:
                return [self.folder / entry for entry in self._monthly_files]
            if name in STANDARD_CODE_LISTS and self._monthly_files:
                return []
        return [self.folder / f"{name}.parquet"]

    def missing(self, *names: str, every_month: bool = True) -> list[str]:
        """Return the tables' missing paths. With ``every_month``, monthly files must cover the whole period."""
        missing_paths = [
            path
            for name in names
            for path in self.paths(name)
            if not Folder(self.spark, path).has(".")
        ]
        if every_month and "raw_trips" in names and self._monthly_files:
            expected_months = [f"{month.start:%Y-%m}" for month in self.period.months()]
            available_months = set(self._monthly_files.values())
            missing_paths += [
                self.folder / f"*{month}.parquet"
                for month in expected_months
                if month not in available_months
            ]
        return missing_paths

    def require(self, *names: str, every_month: bool = True) -> None:
        """Raise ``MissingInputsError`` listing all missing paths, if there are any."""
        if missing_paths := self.missing(*names, every_month=every_month):
            raise MissingInputsError(missing_paths)

    def stamp(self, *names: str) -> int:
        """Return a fingerprint that changes whenever one of the tables' files is added, removed or modified."""
        paths = [literal(path) for name in names for path in self.paths(name)]
        if not paths:
            return 0
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return (
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
            or 0
        )

    def file_names(self, name: str) -> list[str]:
        """Return the distinct ``source_file`` values of a trips table, in code point order."""
        return sorted(
            row.source_file
            for row in self.table(name).select("source_file").distinct().collect()
        )

    def _stream_reader(self, files_per_batch: int) -> DataStreamReader:
        # Raise maxFileAge: by default, Spark ignores files last modified more than a week before the newest one.
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )

    def _read(self, name: str) -> DataFrame:
        paths = self.paths(name)
        if not paths:
            return create_local_table(
                self.spark, STANDARD_CODE_LISTS[name], INPUT_SCHEMAS[name]
            )
        if name == "raw_trips" and self._monthly_files:
            return read_monthly_files(self.spark, paths)
        if name == "zone_lookup" and paths != [self.folder / "zone_lookup.parquet"]:
            return read_zone_csv(self.spark, paths[0])
        return self.spark.read.load(literal(paths[0]), "parquet", INPUT_SCHEMAS[name])

    @cached_property
    def _entries(self) -> list[str]:
        return self.folder.names()

    @cached_property
    def _monthly_files(self) -> dict[str, str]:
        """A mapping of monthly file name to month; empty if the trips are a single table."""
        if "raw_trips.parquet" in self._entries:
            return {}
        matches = (MONTHLY_FILE_REGEX.fullmatch(entry) for entry in self._entries)
        return {match.string: match["month"] for match in matches if match}
