"""Rebuild jobs replace a table while readers keep finding it."""

from __future__ import annotations

import pytest

from cardwatch.plans import dashboard, gold, silver
from cardwatch.sources.tables import KEPT_VERSIONS, publish_table, read_published


def test_readers_keep_their_version_and_a_failed_write_changes_nothing(spark, scratch):
    before = publish_table(spark.range(3), scratch)
    publish_table(before.union(spark.range(10, 11)), scratch)
    assert before.count() == 3 and read_published(spark, scratch).count() == 4
    with pytest.raises(Exception, match="made to fail"):
        publish_table(spark.range(5).selectExpr("raise_error('made to fail') as id"), scratch)
    assert read_published(spark, scratch).count() == 4
    for n in range(KEPT_VERSIONS + 2):
        publish_table(spark.range(n), scratch)
    assert read_published(spark, scratch).count() == KEPT_VERSIONS + 1
