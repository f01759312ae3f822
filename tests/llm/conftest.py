"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest

from sparkspread.llm.joins import BROADCAST_BYTES_SETTING


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest, spark, configure) -> Iterator[None]:
    """Run a test with broadcast joins enabled, then disabled to simulate tables too large to broadcast."""
    if request.param == "shuffle":
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)
