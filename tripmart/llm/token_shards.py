"""Training data file format: shards of fixed-length token sequences and the manifest that describes them."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for a set of token shards.

    Slot ``s`` is stored in shard ``s // sequences_per_shard`` at byte offset ``(s % sequences_per_shard) * stride``.
    ``index`` and ``documents`` are the names of the Parquet tables stored alongside the shards.
    """

    key: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    index: str
    documents: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def read(cls, folder: str) -> Manifest:
        filesystem, path = _file_system(folder)
        with filesystem.open_input_stream(f"{path}/{MANIFEST_FILE}") as stream:
            return cls(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order. To resume with a single seek, pass the number already consumed."""
    manifest, (filesystem, path) = Manifest.read(folder), _file_system(folder)
    first_shard, sequences_to_skip = divmod(
        min(first_slot, manifest.sequences), manifest.sequences_per_shard
    )
    for shard in range(first_shard, manifest.shards):
        with filesystem.open_input_file(f"{path}/{shard_name(shard)}") as stream:
            stream.seek(
                sequences_to_skip * manifest.stride if shard == first_shard else 0
            )
            while record := stream.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype)


def shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


@contextmanager
def shard_writer(folder: str, shard: int) -> Iterator[pa.NativeFile]:
    """Write a shard atomically. Duplicate task attempts write identical bytes, so either can safely commit last."""
    filesystem, path = _file_system(folder)
    temp_path = f"{path}/_{shard_name(shard)}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{shard_name(shard)}")


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    path = re.sub(r"^file:(//)?", "", str(folder))
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
