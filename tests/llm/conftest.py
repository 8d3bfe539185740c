"""Disable AQE partition coalescing, which merges small test data into one partition and hides cross-partition bugs."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from tests.llm.made_up import settings


@pytest.fixture(scope="package", autouse=True)
def several_partitions(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
