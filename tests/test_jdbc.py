"""JDBC copy of the fact table. Runs only against a database named by
TAGMART_TEST_JDBC_URL (with its driver on the Spark classpath)."""

from __future__ import annotations

import os
import uuid

import pytest

from tagmart.sources import jdbc, tables

URL = os.environ.get("TAGMART_TEST_JDBC_URL")


@pytest.mark.skipif(not URL, reason="no test database configured")
def test_fact_table_round_trip(spark, sf0001):
    facts = tables.facts(spark, sf0001)
    back = jdbc.roundtrip(facts, URL, f"facts_{uuid.uuid4().hex[:8]}", "fact_id", num_partitions=4)
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0
