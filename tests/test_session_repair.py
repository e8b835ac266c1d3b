"""Session ids given to events that lack one, compared with a plain search over small made-up timelines."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from clickmart.operators import session_repair
from clickmart.operators.session_repair import repair_session_ids
from clickmart.sinks.parquet import staged

START = 1_570_000_000


def plain_search(events, gap):
    """(user, second, session) rows with their id and its source, found by looking at all events of a user."""
    found, left = {}, {}
    for user, second, session in events:
        if session is not None:
            found[user, second, session] = (session, "supplied")
        elif user is None or second is None:
            found[user, second, session] = (None, None)
        else:
            near = [(abs(s - second), s, i) for u, s, i in events if u == user and s is not None and i is not None and abs(s - second) <= gap]
            if near:
                found[user, second, session] = (min(near)[2], "nearest")
            else:
                left.setdefault(user, set()).add(second)
    for user, seconds in left.items():
        last = None
        for second in sorted(seconds):
            if last is None or second - last > gap:
                begin = second
            found[user, second, None] = (f"{user}-{begin}", "derived")
            last = second
    return Counter((*e, *found[e]) for e in events)


def repaired(spark, events, gap):
    rows = [(u, s if s is None else dt.datetime.fromtimestamp(s, dt.timezone.utc), i) for u, s, i in events]
    result = repair_session_ids(spark.createDataFrame(rows, "user_id long, event_time timestamp, user_session string"), gap)
    return Counter(
        tuple(r) for r in result.selectExpr("user_id", "unix_seconds(event_time)", "user_session", "session_id", "session_source").collect()
    )


def test_equals_a_plain_search(spark):
    draw = random.Random(5)
    events = [(1, START + draw.randrange(4000), draw.choice([None, None, None, "a", "b"])) for _ in range(150)]
    events += [(user, START - 2000 + draw.randrange(4000), None) for user in (2, 3) for _ in range(60)]
    events += [(2, -45, None), (2, -14, None), (2, 20, None), (None, START, None), (4, None, None), (None, None, "c"), (4, None, "d")]
    events += events[:20]
    assert repaired(spark, events, 30) == plain_search(events, 30)


def test_limits_and_ties(spark):
    events = [(1, START, "late"), (1, START, "early"), (1, START + 1800, None), (1, START + 3600, "next"), (1, START + 5401, None), (1, START + 7201, None), (1, START + 9002, None)]
    result = {r[1] - START: r[3:] for r in repaired(spark, events, 1800) if r[2] is None}
    assert result == {
        1800: ("early", "nearest"),
        5401: (f"1-{START + 5401}", "derived"),
        7201: (f"1-{START + 5401}", "derived"),
        9002: (f"1-{START + 9002}", "derived"),
    }


def test_no_events(spark):
    assert not repaired(spark, [], 1800)


def test_only_times_around_missing_ids_are_searched(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(session_repair, "staged", lambda df, name: stored.setdefault(name, staged(df, name)))
    events = [(user, START + 60 * k, "a") for user in range(20) for k in range(3)] + [(3, START + 30, None), (3, START + 90_000, "b")]
    assert repaired(spark, events, 1800)[3, START + 30, None, "a", "nearest"] == 1
    assert sorted((r.user_id, r.second - START) for r in stored["user-moments"].collect()) == [(3, 0), (3, 30), (3, 60), (3, 120)]
