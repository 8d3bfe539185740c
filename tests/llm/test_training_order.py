from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import documents, edge_case_rows, generate_text
from tripmart.llm.feistel import FeistelPermutation
from tripmart.llm.tables import read_table
from tripmart.llm.token_shards import Manifest, read_sequences, shard_name
from tripmart.llm.tokens import resolve_vocabulary_path
from tripmart.llm.training_order import write_training_order
from tripmart.sources.files import Folder

ROWS = [
    (doc_id, generate_text(doc_id, doc_id * 7 % 300))
    for doc_id in range(90)
    if doc_id % 11
]
LAYOUT = {"sequence_length": 64, "sequences_per_shard": 100}


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50256]
        for text in texts
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_001])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(range(size))
    assert sorted(slots) == list(range(size)) == permutation.inverse(slots).tolist()


def test_permutation_is_pseudorandom_and_depends_on_key():
    first, second = (
        FeistelPermutation(20_000, key).forward(range(20_000)) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([first, second, np.roll(first, 1), np.arange(20_000)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**13, "a")
    assert large_permutation.inverse(
        large_permutation.forward([0, 10**13 - 1])
    ).tolist() == [0, 10**13 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


def test_shards_round_trip_all_documents_and_can_be_read_from_any_slot(spark, output):
    rows = ROWS + edge_case_rows()
    index = (
        write_training_order(documents(spark, rows), output, **LAYOUT)
        .orderBy("slot")
        .collect()
    )
    manifest = Manifest.read(output)
    sequences = np.array(list(read_sequences(output)))

    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    expected = encode_texts([text for _, text in sorted_rows])
    stream = sequences[
        FeistelPermutation(len(sequences), manifest.key).forward(range(len(sequences)))
    ].ravel()
    assert stream[: manifest.tokens].tolist() == [
        token for ids in expected for token in ids
    ]
    assert set(stream[manifest.tokens :]) <= {manifest.end_id}
    doc_offsets = (
        spark.read.parquet(f"{output}/{manifest.documents}")
        .orderBy("first_token")
        .collect()
    )
    assert [
        stream[row.first_token : row.first_token + row.n_tokens].tolist()
        for row in doc_offsets
    ] == expected

    assert (
        [row.slot for row in index]
        == list(range(manifest.sequences))
        != [row.sequence_id for row in index]
    )
    assert sum(row.n_tokens for row in index) == manifest.tokens
    shards = [
        Path(output, shard_name(shard)).read_bytes() for shard in range(manifest.shards)
    ]
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][: manifest.stride])
        == row.ids_crc32
        for row in index
    )
    for slot in (1, 100, 257, manifest.sequences, manifest.sequences + 500):
        assert [ids.tolist() for ids in read_sequences(output, slot)] == sequences[
            slot:
        ].tolist()


def test_corpus_round_trip(spark, usual_tables, output):
    corpus_df = read_table(spark, usual_tables, "documents")
    slots = [
        row.slot
        for row in write_training_order(corpus_df, output)
        .orderBy("sequence_id")
        .collect()
    ]
    expected = [
        token
        for ids in encode_texts(
            [row.text for row in corpus_df.orderBy("doc_id").collect()]
        )
        for token in ids
    ]
    assert (
        np.array(list(read_sequences(output)))[slots].ravel()[: len(expected)].tolist()
        == expected
    )


def test_failed_run_can_be_retried_and_output_is_independent_of_row_order(
    spark, output, monkeypatch
):
    def read_shard_bytes() -> list[bytes]:
        return [file.read_bytes() for file in sorted(Path(output).glob("shard-*.bin"))]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "add_text", lambda *_: 1 / 0)
        write_training_order(documents(spark, ROWS), output, **LAYOUT)
    shards_before_retry = read_shard_bytes()
    write_training_order(documents(spark, ROWS[::-1]).repartition(5), output, **LAYOUT)
    assert len(shards_before_retry) > 1 and read_shard_bytes() == shards_before_retry
    with pytest.raises(FileExistsError):
        write_training_order(documents(spark, ROWS), output)


def test_write_task_count_scales_with_corpus_size(spark, output, monkeypatch):
    monkeypatch.setattr("tripmart.llm.training_order.BYTES_PER_RANGE", 2 * 100 * 64 * 2)
    index_df = write_training_order(
        documents(spark, ROWS + edge_case_rows()), output, **LAYOUT
    )
    shards_per_task = (
        index_df.select("_metadata.file_path", "shard")
        .distinct()
        .groupBy("file_path")
        .count()
        .collect()
    )
    assert max(count for _, count in shards_per_task) <= 2
    assert sum(count for _, count in shards_per_task) == Manifest.read(output).shards


def test_empty_input_writes_no_shards(spark, output):
    assert (
        write_training_order(documents(spark, []), output).collect()
        == list(read_sequences(output))
        == []
    )
