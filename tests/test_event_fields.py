"""Fields of made-up log events that come, go and change type."""

import datetime as dt

from occulake.plans import event_fields


def test_changes_between_days(spark, tmp_path):
    lines = [
        '{"timestamp": "2025-10-01T08:00:00", "status": "ok", "count": 1, "note": null}',
        '{"timestamp": "2025-10-01T09:00:00", "status": "ok", "count": 2}',
        '{"timestamp": "2025-10-04T08:00:00", "count": "three", "note": "late", "host": {"name": "a"}}',
        '{"timestamp": "2025-10-05T08:00:00", "count": "four", "note": null, "host": {"name": "b"}}',
        '{"count": 1.5}', '[1, 2]', '"text"', "not json", "", None,
    ]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{tmp_path}/run_events.parquet")
    aside = f"{tmp_path}/aside"
    rows = event_fields.event_field_changes(spark, str(tmp_path), aside).collect()
    assert {r.line for r in spark.read.parquet(aside).collect()} == {"[1, 2]", '"text"', "not json", "", None}
    found = {(r.day and r.day.day, r.field): (r.events, r.change) for r in rows}
    assert len(found) == len(rows)
    assert found == {
        (1, "timestamp"): (2, None), (1, "status"): (2, None), (1, "count"): (2, None), (1, "note"): (1, None),
        (4, "timestamp"): (1, None), (4, "status"): (0, "vanished"), (4, "count"): (1, "retyped"), (4, "note"): (1, None), (4, "host"): (1, "appeared"),
        (5, "timestamp"): (1, None), (5, "count"): (1, None), (5, "note"): (1, None), (5, "host"): (1, None),
        (None, "count"): (1, None),
    }
    assert {r.types[0] for r in rows if r.field == "count" and r.day == dt.date(2025, 10, 4)} == {"STRING"}
    assert event_fields.fields_by_day(spark.createDataFrame([], "line string")).count() == 0
