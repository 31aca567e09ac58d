"""Spark session fixtures that split even small inputs into many blocks."""

import pytest

from ticketmill.llm.common.blocks import BLOCK_BYTES_CONF
from ticketmill.llm.common.exchange import FAN_OUT_CONF


@pytest.fixture(scope="session")
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_CONF, "3000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def relaying(spark):
    """Return a session with small blocks and a fan-out low enough to force multi-hop exchanges."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_CONF, "3000")
    session.conf.set(FAN_OUT_CONF, "4")
    return session
