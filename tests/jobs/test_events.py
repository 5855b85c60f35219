"""Test silver ingestion of events with JSON payloads against hand-computed expected rows."""

from datetime import datetime

from lodgelake.plans.ingest import events_to_silver

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
NOON = datetime(2019, 3, 1, 12)


def make_event(event_id, props='{"k": 1}', user_id=7, event_type="view", value=1.5):
    return event_id, NOON, user_id, event_type, value, props


def loaded(spark, data_dir, events):
    spark.createDataFrame(events, SCHEMA).coalesce(1).write.parquet(
        f"{data_dir}/events.parquet"
    )
    return sorted(events_to_silver(spark, str(data_dir)).collect())


def test_parses_quoted_and_unquoted_numbers_and_drops_invalid_rows(spark, tmp_path):
    valid_cases = {
        '{"k": 5}': 5,
        '{"k": "6"}': 6,
        '{"k": -7.9}': -7,
        '{"other": 1, "k": "+8.2"}': 8,
    }
    invalid_payloads = [
        None,
        '{"k": 5',
        "[5]",
        "{}",
        '{"k": "five"}',
        '{"k": 9223372036854775808}',
    ]
    payloads = [*valid_cases] * 15 + invalid_payloads
    rows = loaded(
        spark,
        tmp_path,
        [make_event(event_id, props) for event_id, props in enumerate(payloads)],
    )
    assert rows == [
        (event_id, NOON, 7, "view", 1.5, k)
        for event_id, k in enumerate([*valid_cases.values()] * 15)
    ]


def test_deduplicates_on_retained_columns(spark, tmp_path):
    differing_user_events = [
        make_event(1),
        make_event(1, user_id=None),
        make_event(1, user_id=8),
    ]
    differing_payload_events = [make_event(2), make_event(2, '{"k": 2}')]
    duplicate_blank_events = [make_event(3, event_type="", value=float("nan"))] * 2
    rows = loaded(
        spark,
        tmp_path,
        differing_user_events + differing_payload_events + duplicate_blank_events,
    )
    assert [
        (row.event_id, row.user_id, row.event_type, str(row.value), row.k)
        for row in rows
    ] == [
        (1, None, "view", "1.5", 1),
        (2, None, "view", "1.5", 1),
        (2, None, "view", "1.5", 2),
        (3, None, "", "nan", 1),
    ]
