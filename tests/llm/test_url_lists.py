"""All hosts and list entries in this module are synthetic."""

from __future__ import annotations

import random
import re
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

from tests.llm.made_up import physical_plan, table
from tripmart.llm.url_lists import (
    ACTIONS,
    OPEN_END_MICROS,
    classify_captures,
    build_validity_intervals,
)

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"

# Daylight saving time starts on this date in the session time zone, so one hour is skipped.
START = datetime(2024, 3, 10)


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def replay_entries(entries: list[tuple], url: str, as_of: datetime) -> tuple:
    """Return the expected classification of a URL by replaying all list entries up to ``as_of``."""
    current_actions = {}
    sorted_entries = sorted(
        entries,
        key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or datetime.max),
    )
    for name, pattern, action, effective_at, expires_at in sorted_entries:
        if effective_at <= as_of:
            current_actions[name, pattern] = (
                action if expires_at is None or as_of < expires_at else "remove"
            )
    parsed_url, matches = urlsplit(url), []
    for (name, pattern), action in current_actions.items():
        domain, *segments = pattern.split("/")
        in_domain = f".{parsed_url.hostname}".endswith(f".{domain}")
        if (
            in_domain
            and parsed_url.path.split("/")[1:][: len(segments)] == segments
            and action != "remove"
        ):
            matches.append((domain.count("."), len(segments), action, name, pattern))
    *_, action, name, pattern = max(matches, default=(None,) * 5)
    return action == "block", len(matches), name, pattern, action


def test_classification_matches_replay_of_list_entries(spark):
    rng = random.Random(1)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.test"]
    paths = ["", "/news", "/news/2024", "/newsletter"]
    timestamps = [
        hours_after_start(rng.choice([0.25, 6, 900]) * rng.randrange(24))
        for _ in range(60)
    ]
    pick = rng.choice
    entries = [
        (
            pick("pq"),
            pick(hosts) + pick(paths),
            pick(ACTIONS),
            pick(timestamps),
            pick([None, None, pick(timestamps)]),
        )
        for _ in range(400)
    ]
    offsets = [timedelta(microseconds=micros) for micros in (-1, 0, 1)]
    captures = [
        (
            page_id,
            f"https://{pick(hosts)}{pick(paths)}?q=/x",
            pick(timestamps) + pick(offsets),
        )
        for page_id in range(600)
    ]
    result_df = classify_captures(
        table(spark, captures, CAPTURES_SCHEMA),
        table(spark, entries + entries[:50], ENTRIES_SCHEMA),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result_df)
    )
    assert [row[4:] for row in result_df.orderBy("page_id").collect()] == [
        replay_entries(entries, *row[1:]) for row in captures
    ]


def test_edge_case_urls_and_entries(spark):
    entries = [
        (None, "HTTP://*.Bad.Example./", "BLOCK", hours_after_start(1), None),
        ("p", "[::1]", "block", hours_after_start(1), None),
        ("p", None, "block", hours_after_start(1), None),
        ("p", "", "block", hours_after_start(1), None),
        ("p", "good.example", None, hours_after_start(1), None),
        ("p", "good.example", "unheard of", hours_after_start(1), None),
        ("p", "good.example", "block", None, None),
    ]
    blocked_urls = [
        "https://me@WWW.bad.example.:8080/a//b#c",
        " bad.example",
        "http://[::1]:80/",
    ]
    blocked_urls.append("//bad.example" + "/x" * 50_000)
    allowed_urls = [
        None,
        "",
        "???",
        "//good.example/bad.example",
        "ftp://bad.example@good.example",
        "//notbad.example",
    ]
    captures = [
        (page_id, url, hours_after_start(2))
        for page_id, url in enumerate(blocked_urls + allowed_urls)
    ]
    captures += [
        captures[0],
        (None, blocked_urls[0], hours_after_start(2)),
        (99, blocked_urls[0], None),
    ]
    actual = classify_captures(
        table(spark, captures, CAPTURES_SCHEMA), table(spark, entries, ENTRIES_SCHEMA)
    ).collect()
    assert len(actual) == len(captures) - 1
    assert {row.page_id for row in actual if row.blocked} == {None, 0, 1, 2, 3}


def test_duplicate_captures_count_each_matching_entry_once(spark):
    entries = [
        ("p", "a.example", "block", hours_after_start(0), None),
        ("q", "a.example/news", "allow", hours_after_start(0), None),
    ]
    captures = [(1, "http://a.example/news", hours_after_start(1))] * 5
    result_df = classify_captures(
        table(spark, captures, CAPTURES_SCHEMA), table(spark, entries, ENTRIES_SCHEMA)
    )
    assert [row[4:] for row in result_df.collect()] == [
        (False, 2, "q", "a.example/news", "allow")
    ]


def test_validity_intervals_support_timestamps_with_and_without_time_zone(spark):
    def to_epoch_micros(hours: float) -> int:
        return int(hours_after_start(hours).replace(tzinfo=UTC).timestamp()) * 10**6

    changes = [("block", 2.5), ("remove", 3), ("allow", 50)]
    expected = [
        ("block", to_epoch_micros(2.5), to_epoch_micros(3)),
        ("allow", to_epoch_micros(50), OPEN_END_MICROS),
    ]
    for tz, schema in (
        (None, ENTRIES_SCHEMA),
        (UTC, ENTRIES_SCHEMA.replace("_ntz", "")),
    ):
        entries = [
            (
                "p",
                "a.example",
                action,
                hours_after_start(hours).replace(tzinfo=tz),
                None,
            )
            for action, hours in changes
        ]
        intervals_df = build_validity_intervals(
            table(spark, entries, schema).drop("expires_at")
        ).orderBy("valid_from")
        assert [row[2:] for row in intervals_df.collect()] == expected


def test_empty_tables(spark):
    captures_df = table(
        spark, [(1, "http://a.example", hours_after_start(1))], CAPTURES_SCHEMA
    )
    entries_df = table(
        spark, [("p", "a.example", "block", hours_after_start(0), None)], ENTRIES_SCHEMA
    )
    assert classify_captures(captures_df.limit(0), entries_df).collect() == []
    assert [
        row.blocked
        for row in classify_captures(captures_df, entries_df.limit(0)).collect()
    ] == [False]
