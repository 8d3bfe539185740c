"""Utilities for processing Arrow batches of text inside Spark tasks, a few megabytes at a time."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

import tripmart
from tripmart.sources.files import Folder
from tripmart.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Keep slices small: the arrays derived from a slice use about 20x the memory of its text.
SLICE_BYTES = 3 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

CHUNK_ELEMENTS = 4096


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow column of numeric lists, which must not contain nulls."""
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(),
            np.r_[0, np.cumsum(lengths, dtype=np.int64)],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package in case it is not installed on the executors.

    Lowers the session's Arrow batch size to ``SLICE_BYTES`` unless it is already configured. By default, a batch of
    text can use up to 64 MB, both off-heap on the executor and in the Python worker.
    """
    spark = rows.sparkSession
    _ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(apply_and_release_memory, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``, shipping this package to the executors.

    Each group is loaded into memory, so the caller must bound the group size.
    """
    _ship_package(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def sum_arrays(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Return the element-wise sum of all arrays that ``func`` produces from the rows.

    Each task computes a partial sum. The partial sums are shuffled in chunks and merged, so only the total is
    collected to the driver. Sums are accumulated in double precision, and the result is cast to ``dtype``.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for array in func(batches):
            total += array
        starts = range(0, total.size, CHUNK_ELEMENTS) if total.any() else ()
        yield from _to_chunk_batches(
            {start: total.ravel()[start : start + CHUNK_ELEMENTS] for start in starts}
        )

    def merge_chunks(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, content in zip(
                batch["start"].to_pylist(), RaggedArray.of_bytes(batch["content"])
            ):
                totals[start] = totals.get(start, 0) + content.view(np.float64)
        yield from _to_chunk_batches(
            {start: values.astype(dtype) for start, values in totals.items()}
        )

    schema = "start long, content binary"
    total = np.zeros(shape, dtype)
    chunks_df = map_batches(
        map_batches(rows, sum_partition, schema).repartition("start"),
        merge_chunks,
        schema,
    )
    for start, content in chunks_df.collect():
        total.ravel()[start : start + CHUNK_ELEMENTS] = np.frombuffer(content, dtype)
    release_memory()
    return total


def release_memory() -> None:
    """Release unused memory to the OS. Python processes are reused across jobs and would stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def column_names(schema: str) -> list[str]:
    """The names in a flat schema such as ``"doc_id long, text string"``. Unlike Spark's parser, it works in a task."""
    return [column.split()[0] for column in schema.split(",")]


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches at row boundaries into non-empty slices of about ``SLICE_BYTES`` of ``text``."""
    for batch in filter(len, batches):
        starts = RaggedArray.of_bytes(batch["text"]).bounds[:-1]
        split_points = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> RaggedArray:
    """Split each text on ASCII whitespace and return a 64-bit hash per word.

    Words that are empty after ``normalize`` are dropped. Each distinct word is normalized and hashed only once.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocabulary = normalize(words.dictionary).cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(vocabulary),
    )
    indices = words.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy()
    empty_positions = np.flatnonzero(
        (RaggedArray.of_bytes(vocabulary).lengths == 0)[indices]
    )
    return RaggedArray(
        hashes[np.delete(indices, empty_positions)],
        bounds - np.searchsorted(empty_positions, bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _to_chunk_batches(totals: dict[int, np.ndarray]) -> Batches:
    for start, values in totals.items():
        yield pa.record_batch({"start": [start], "content": [values.tobytes()]})


@cache
def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(tripmart.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit already distributes to the executors.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{new_scratch_path(spark)}.zip"
    Folder(spark, path).write_bytes(".", buffer.getvalue())
    spark.sparkContext.addPyFile(path)
