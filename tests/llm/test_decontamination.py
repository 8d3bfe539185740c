from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import STOP_WORDS, documents, generate_text, table
from tripmart.llm import latent_space
from tripmart.llm.tables import read_table


def create_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string, answer string")


def embed_in_text(seed: int, leaked_text: str) -> str:
    return f"{generate_text(10_000 + seed, seed % 97)} {leaked_text} {generate_text(20_000 + seed, seed % 53)}"


def replace_content_words(text: str, fraction: float, seed: int) -> str:
    """Simulate a paraphrase by replacing up to ``fraction`` of the words, except stop words and the last three."""
    words = text.split()
    content_indices = [
        index for index, word in enumerate(words[:-3]) if word not in STOP_WORDS
    ]
    for index in random.Random(seed).sample(
        content_indices, min(int(fraction * len(words)), len(content_indices))
    ):
        words[index] = f"other{seed}x{index}"
    return " ".join(words)


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"topic{i % 4}word{rng.randrange(12)}" for _ in range(32))
        for i in range(200)
    ]
    docs = documents(spark, enumerate(texts)).select("text", F.lit(1.0).alias("weight"))
    frequencies, num_passages = latent_space.count_passage_frequencies(docs)
    space = latent_space.fit_latent_space(docs, frequencies, num_passages, 4)

    terms, _ = latent_space.split_into_passages(
        latent_space.hash_normalised_words(pa.array(texts)), 32
    )
    vocabulary = np.unique(terms[terms != latent_space.PADDING_TERM])
    term_counts = (terms[:, :, None] == vocabulary).sum(axis=1)
    assert (
        num_passages == 200
        and frequencies[vocabulary].tolist() == (term_counts > 0).sum(axis=0).tolist()
    )
    singular_values = np.linalg.svd(
        term_counts * space.weights[vocabulary], compute_uv=False
    )[:4]
    assert np.linalg.norm(space.project(terms), axis=0) == pytest.approx(
        singular_values, rel=0.02
    )


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    passages = np.minimum(rng.geometric(0.05, (1500, 32)), 199)
    term_counts = (passages[:, :, None] == np.arange(200)).sum(axis=1)
    matrix, weights = (
        rng.integers(-3, 4, shape).astype(np.float32) for shape in [(200, 5), (1500, 1)]
    )
    projected = latent_space._sparse_matmul(passages, matrix)
    sketch = latent_space._sparse_transpose_matmul(passages, projected, weights)
    assert np.array_equal(projected, term_counts @ matrix)
    assert (
        np.array_equal(sketch[:200], term_counts.T @ (projected * weights))
        and not sketch[200:].any()
    )
