"""What other sessions see of published tables, and connection checks with a budget."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardwatch.functions.parsing import event_time_from, parse_payload
from cardwatch.operators.ingest import decode_messages
from cardwatch.plans.inputs import ALERTS, MESSAGES, load, load_stream
from cardwatch.plans.publish import VIEWS, publish_views, read_views
from cardwatch.sources.messages import tap_stream
from cardwatch.sources.tables import KEPT_VERSIONS, Layout
from tests.helpers import same_rows


def test_another_session_reads_all_views_from_one_state(spark, sf0001, scratch):
    alerts, layout, other = load(spark, sf0001, ALERTS), Layout(scratch), spark.newSession()
    publish_views(alerts.limit(20), layout)
    before = read_views(other, layout)
    publish_views(alerts, layout)
    after = read_views(other, layout)
    assert before.keys() == after.keys() == VIEWS.keys()
    for views, total in ((before, 20), (after, alerts.count())):
        assert views["alert_listing"].count() == views["alert_details"].count() == total
        for name in ("alerts_over_time", "top_users"):
            assert views[name].agg(F.sum("anomaly_count")).first()[0] == total


def test_reruns_leave_the_same_views_and_no_old_copies(spark, sf0001, scratch):
    alerts, layout = load(spark, sf0001, ALERTS).limit(20), Layout(scratch)
    for _ in range(KEPT_VERSIONS + 2):
        views = publish_views(alerts, layout)
    assert same_rows(views["top_users"], VIEWS["top_users"](alerts))
    assert len(os.listdir(os.path.join(layout.dashboard, "versions"))) == KEPT_VERSIONS


def test_a_tap_says_whether_it_read_everything(spark, sf0001):
    bodies = decode_messages(load_stream(spark, sf0001, MESSAGES))
    total = load(spark, sf0001, MESSAGES).count()
    for name, rows, kept, complete in (("tap_all", total, total, True), ("tap_few", 10, 10, False)):
        tap = tap_stream(bodies, name, seconds=60, rows=rows)
        assert (tap.preview.count(), tap.complete, tap.error) == (kept, complete, None)
    assert not tap_stream(bodies, "tap_hasty", seconds=0.001).complete
    failed = tap_stream(bodies.select(F.raise_error(F.lit("made-up failure")).cast("string")), "tap_failed", seconds=60)
    assert not failed.complete and "made-up failure" in failed.error
    assert not [q for q in spark.streams.active if q.name and q.name.startswith("tap_")]


def test_a_tap_keeps_its_rows_in_the_cluster_and_not_in_the_driver(spark, sf0001):
    bodies = decode_messages(load_stream(spark, sf0001, MESSAGES))
    for _ in range(2):
        tap = tap_stream(bodies, "tap_cached", seconds=None, rows=None)
        assert tap.complete and spark.catalog.isCached("tap_cached")
        assert same_rows(tap.preview, decode_messages(load(spark, sf0001, MESSAGES)))


def test_text_behind_a_json_object_makes_a_body_malformed(spark):
    # Bodies made up for this test; the first four are whole objects.
    bodies = ['{"userId":"u"}', ' {"userId":"u"} \n', '{"userId":"u","amount":NaN}', '{"userId":"u","amount":"12"}']
    bodies += ['{"userId":"u"} x', '{"userId":"u"}{}', '{"userId":"u"}]', '{"userId":"u"}}', '{"userId":"u"},', '[{"userId":"u"}]', '{"userId":"u","am', "", "null", None]
    parsed = spark.createDataFrame([(b,) for b in bodies], "body string").select(parse_payload(F.col("body"))["userId"].alias("user")).collect()
    assert [r["user"] for r in parsed] == ["u"] * 4 + [None] * 10


def test_times_without_offset_are_utc_in_every_session(spark):
    times = {
        "2026-03-01": "2026-03-01 00:00:00", "2026-03-01T10:20": "2026-03-01 10:20:00", "2026-03-01 10:20:30.5": "2026-03-01 10:20:30.5",
        "2026-03-01T10:20:30+01:00": "2026-03-01 09:20:30", "2026-03-01T10:20:30Z": "2026-03-01 10:20:30", "soon": None, "": None,
    }
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    rows = session.createDataFrame(list(times.items()), "raw string, utc string")
    seconds = F.unix_micros(F.try_to_timestamp(F.concat("utc", F.lit("Z"))))
    assert rows.where(~F.unix_micros(event_time_from("raw")).eqNullSafe(seconds)).count() == 0
