from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripmart.llm import batches
from tripmart.llm.tokens import Encoder, resolve_vocabulary_path

WHITESPACE = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
NON_WHITESPACE = [
    "a",
    "the",
    "42",
    "!?",
    "'s",
    "é",
    "à",
    "ß",
    "数",
    "🙂",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(WHITESPACE + NON_WHITESPACE)
    | st.characters(categories=["Z"])
    | st.text(max_size=3)
).map("".join)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(file, monkeypatch):
    monkeypatch.setattr("tripmart.llm.tokens.REMEMBERED_BYTES", 5000)
    path = os.path.join(os.path.dirname(resolve_vocabulary_path()), file)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=5))
    def assert_ids_match(texts):
        actual = encoder.encode(pa.array(["left out", *texts]).slice(1), 7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected

    assert_ids_match()


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path()


def test_arrow_batch_size_defaults_to_slice_size_unless_configured(spark):
    for configured, expected in (None, str(batches.SLICE_BYTES)), ("1000", "1000"):
        session = spark.newSession()
        if configured:
            session.conf.set(batches.ARROW_BATCH_BYTES_KEY, configured)
        assert batches.map_batches(session.range(3), iter, "id long").count() == 3
        assert session.conf.get(batches.ARROW_BATCH_BYTES_KEY) == expected


def test_batch_slicing_does_not_split_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["", "a" * 35, "bb", "", "c" * 9, "d"]})
    slices = [
        chunk["text"].to_pylist()
        for chunk in batches.slice_text_batches([batch.slice(0, 0), batch])
    ]
    assert slices == [["", "a" * 35], ["bb", "", "c" * 9], ["d"]]
