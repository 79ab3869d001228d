"""Outlines of box unions and busy hours against plain versions, on made-up cells."""

import random
from collections import defaultdict
from statistics import mean, stdev

from pyspark.sql import functions as F

from gridpulse.operators.outlines import outlines
from gridpulse.plans import events

BOXES = "area long, lat_min double, lat_max double, lon_min double, lon_max double"


def inside(ring, x, y):
    """Times that a ring runs round a position, counterclockwise."""
    up = [(a, b) for a, b in zip(ring, ring[1:]) if a[0] == b[0] and a[0] > x and min(a[1], b[1]) < y < max(a[1], b[1])]
    return sum(1 if b[1] > a[1] else -1 for a, b in up)


def test_outlines_enclose_exactly_the_boxes(spark):
    rng = random.Random(5)
    size, boxes = 12, []
    for area, share in enumerate((0.3, 0.5, 0.8)):
        boxes += [(area, i, i + 1, j, j + 1) for i in range(size) for j in range(size) if rng.random() < share]
    # Boxes of all sizes that overlap, repeat or have no extent.
    for _ in range(25):
        i, j = rng.randrange(size - 3), rng.randrange(size - 3)
        boxes.append((3, i, i + rng.randrange(4), j, j + rng.randrange(4)))
    boxes += boxes[-5:] + [(4, 1, 1, 2, 3)]
    rows = [(b[0], *(n / 64 for n in b[1:])) for b in boxes] + [(5, None, 1.0, 1.0, 2.0)]
    found = defaultdict(list)
    for r in outlines(spark, spark.createDataFrame(rows, BOXES), width=1 / 20).orderBy("area", "ring_number").collect():
        found[r.area].append(r)
    assert set(found) == {0, 1, 2, 3}
    for area, rings in found.items():
        assert [r.ring_number for r in rings] == list(range(1, len(rings) + 1))
        assert [(r.is_hole, r.ring[0]) for r in rings] == sorted((r.is_hole, r.ring[0]) for r in rings)
        for r in rings:
            corners = [tuple(p) for p in r.ring]
            assert corners[0] == corners[-1] == min(corners) and len(set(corners)) == len(corners) - 1
            turns = zip(corners[-2:-1] + corners, corners, corners[1:])
            assert all((a[0] == b[0]) != (b[0] == c[0]) for a, b, c in turns)
            doubled = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(corners, corners[1:]))
            assert (doubled < 0) == r.is_hole
        for i in range(size):
            for j in range(size):
                covered = any(b[0] == area and b[1] <= i < b[2] and b[3] <= j < b[4] for b in boxes)
                assert sum(inside(r.ring, (j + 0.5) / 64, (i + 0.5) / 64) for r in rings) == covered


def test_rings_part_where_they_meet_in_a_corner(spark):
    # A frame whose ends only touch in a corner has a hole; two boxes that do are two rings.
    frame = [(0, 0), (0, 1), (0, 2), (1, 0), (2, 0), (2, 1), (1, 2)]
    rows = [(1, float(i), i + 1.0, float(j), j + 1.0) for i, j in frame] + [(2, 0.0, 1.0, 0.0, 1.0), (2, 1.0, 2.0, 1.0, 2.0)]
    found = outlines(spark, spark.createDataFrame(rows, BOXES), width=1.0).orderBy("area", "ring_number").collect()
    assert [(r.area, r.is_hole, len(r.ring)) for r in found] == [(1, False, 7), (1, True, 5), (2, False, 5), (2, False, 5)]
    assert found[1].ring == [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]


def plain_events(hours, neighbours):
    usual = defaultdict(list)
    for (cell, hour), n in hours.items():
        usual[cell, hour % 24].append(n)
    extra = {}
    for (cell, hour), n in hours.items():
        own = usual[cell, hour % 24]
        if len(own) > 1 and n * (1 - 1e-9) > mean(own) + 3 * stdev(own):
            extra[cell, hour] = n - mean(own)
    out, left = [], set(extra)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            cell, hour = at = todo.pop()
            group.add(at)
            near = {(cell, hour - 1), (cell, hour + 1)} | {(b, hour) for a, b in neighbours if a == cell}
            todo += near & left
            left -= near
        first = min((hour, cell) for cell, hour in group)
        out.append((*first, max(h for _, h in group), len({c for c, _ in group}), len(group), round(sum(extra[g] for g in group), 6)))
    return sorted(out)


def test_events_equal_plain_search(spark):
    rng = random.Random(3)
    hours = {(cell, hour): rng.choice([1.0, 1.1, 1.2]) for cell in range(16) for hour in range(24 * 20) if rng.random() < 0.95}
    for _ in range(12):
        cell, hour = rng.randrange(15), rng.randrange(470)
        hours |= {(c, h): 50.0 + c for c in (cell, cell + 1) for h in range(hour, hour + rng.randrange(1, 5))}
    hours |= {(99, hour): 0.1 for hour in range(0, 480, 24)} | {(98, 5): 7.0}
    neighbours = [(a, b) for a in range(16) for b in range(16) if abs(a - b) == 1 and {a, b} != {7, 8}]
    table = spark.createDataFrame([(*k, n) for k, n in hours.items()], "square_id long, hour long, activity double")
    beside = spark.createDataFrame(neighbours, "cell_id long, neighbour_id long")
    found = events.events(spark, events.busy_hours(table), beside)
    seconds = [F.unix_seconds(c).alias(c) for c in ("first_hour", "last_hour")]
    rows = found.select(seconds[0], "square_id", seconds[1], "cells", "cell_hours", F.round("extra_activity", 6)).collect()
    expected = plain_events(hours, neighbours)
    assert sorted((r[0] // 3600, r[1], r[2] // 3600, *r[3:]) for r in rows) == expected and len(expected) > 5
    assert events.events(spark, events.busy_hours(table.limit(0)), beside).count() == 0
