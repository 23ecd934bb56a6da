"""The feed over time on made-up events: replacements, retractions, late and repeated deliveries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from corate.operators.ids import running_totals

FEED = "event_id long, user_id string, business_id string, stars double, action string, event_time timestamp, arrival_time timestamp"
START = datetime(2026, 1, 30, 22)


def made_up() -> tuple[list[tuple], list[tuple]]:
    """Invented ratings and events; user u0 has half of all events, and several happen at the same moment."""
    draw = random.Random(6)
    base = [(f"u{u}", f"b{b}", float(draw.randint(1, 5))) for u in range(4) for b in range(3) if draw.random() < 0.6]
    events = []
    for k in range(200):
        user, action = draw.choice(["u0", "u0", "u0", "u1", "u2", "u3", "u4"]), draw.choice(["rate", "update", " RETRACT", "gone"])
        at = START + timedelta(hours=draw.randrange(90))
        events.append((k, user, f"b{draw.randrange(5)}", draw.choice([1.0, 2.0, 5.0, 9.0]), action, at, at))
    return base, events


def replay(base: list[tuple], events: list[tuple]) -> tuple[dict, dict]:
    """The prediction before each rating, and the ratings after each event."""
    now, before, after = {(u, b): s for u, b, s in base}, {}, {}
    for event_id, user, business, stars, action, at, _ in sorted(events, key=lambda e: (e[5], e[0])):
        action = action.strip().lower()
        if action == "retract":
            now.pop((user, business), None)
        elif action in ("rate", "update") and 1 <= stars <= 5:
            own = [s for (u, _), s in now.items() if u == user]
            before[event_id] = (len(own), sum(own) / len(own) if own else 3.5)
            now[user, business] = stars
        after[at] = dict(now)
    return before, after


def frames(spark, base, events):
    return spark.createDataFrame(base, "user_id string, business_id string, stars double"), spark.createDataFrame(events, FEED)


def test_running_totals_over_many_ranges(spark):
    rows = [("hot" if k % 3 else f"g{k % 7}", k, k * k) for k in range(400)]
    want, sums = {}, {}
    for group, k, value in rows:
        want[k] = sums.get(group, 0)
        sums[group] = want[k] + value
    frame = spark.createDataFrame(rows, "g string, k long, v long").repartition(5)
    got = running_totals(frame, ["g"], ["k"], ["v"], n_ranges=9)
    assert {r.k: r.v_before for r in got.collect()} == want
