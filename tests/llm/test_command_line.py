from __future__ import annotations

import pytest

from tripmart.llm.__main__ import main
from tripmart.llm.token_shards import Manifest, read_sequences


def test_writes_query_results_and_shards_to_output_directory(
    spark, small_tables, tmp_path
):
    main(["pattern_packing", small_tables, str(tmp_path / "pieces")])
    main(["training_order", small_tables, str(tmp_path / "100% [shards]")])
    manifest = Manifest.read(str(tmp_path / "100% [shards]"))
    assert spark.read.parquet(str(tmp_path / "pieces")).selectExpr(
        "sum(length)"
    ).first() == (manifest.tokens,)
    assert (
        len(list(read_sequences(str(tmp_path / "100% [shards]")))) == manifest.sequences
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "jaccard_classes" in capsys.readouterr().out
