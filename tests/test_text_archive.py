"""The text archive comes back as it was written; its odd lines are made up for the test."""

from __future__ import annotations
from cinerate.sources.feeds import quarantine_movie_lines


def test_catalogue_lines_that_fail(spark):
    lines = ["5::Fine::Drama", "", "  \r", "x::No id::War", "::No id::", "6"]
    feed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    feed = feed.selectExpr("*", "timestamp'2009-02-01' AS landed_at")
    assert {(r.line_no, r.reason) for r in quarantine_movie_lines(feed).collect()} == {
        (1, "blank"), (2, "blank"), (3, "bad_number"), (4, "bad_number")}
