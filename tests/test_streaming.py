"""Streaming jobs restarted between micro-batches must match the batch SQL result over the full input."""

import pytest
from tallypress.sources.tables import TableReader
from tallypress.streaming import alerts, facts, monitors
from tallypress.streaming.landing import LandingTables
from tests.builders import to_multiset, field_map, make_current_feed_df, make_submission
from tests.comparison import connect


def land(files, folder):
    landing = LandingTables(files.sparkSession, folder)
    landing.land(files)
    return landing.totals()


# Query name -> (job function, streaming source table, *static tables).
JOBS = {
    "stream_land_drop_files": (land, "drop_files"),
    "stream_conform_submissions": (
        facts.conform_stream,
        "submissions",
        "org_register",
        "field_map",
    ),
    "stream_masked_release": (
        facts.mask_stream,
        "legacy_submissions",
        "indicator_metadata",
    ),
    "stream_arrival_windows": (monitors.arrival_windows, "submissions"),
    "stream_unexpected_code_alerts": (
        monitors.unexpected_code_alerts,
        "submissions",
        "field_map",
        "indicator_metadata",
    ),
    "stream_submission_sessions": (monitors.submission_sessions, "submissions"),
    "stream_return_completion": (
        monitors.return_completion,
        "submissions",
        "field_map",
    ),
    "stream_numerator_alerts": (alerts.numerator_alerts, "submissions", "field_map"),
}


def test_numerator_alerts_fire_once_per_value_pair_within_a_submission(spark, tmp_path):
    values = [-(2**63), -5, -1, 0, 1, 2, 3, 7, 8, 255, 256, 2**40, 2**63 - 1]
    rows = [
        make_submission(measure, value)
        for value in values
        for measure in ("Numerator", "Denominator")
    ]
    for batch in (rows[::3], rows):
        make_current_feed_df(spark, batch).write.mode("append").parquet(
            str(tmp_path / "submissions.parquet")
        )
        stream_df = TableReader(spark, str(tmp_path)).stream("submissions")
        alerts_df = alerts.numerator_alerts(
            stream_df, field_map(spark), str(tmp_path / "job")
        )
    assert to_multiset(alerts_df, "numerator", "denominator") == to_multiset(
        [(a, b) for a in values for b in values if a > b]
    )
