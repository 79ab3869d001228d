"""Hard negatives against a plain comparison of all rows. The vectors are made up."""

import numpy as np

from gridpulse.llm import hard_negatives as H


def expected(rows, anchors, positives, negatives, least):
    fit = [(i, label, np.array(v, object)) for i, label, v in rows if None not in (i, label, v) and all(x is not None and abs(x) < np.inf for x in v)]
    out = set()
    for a, label, v in fit:
        if a not in anchors:
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w in fit if i != a and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            below = [x for x in scored if x[2] != label and least * -s <= 100 * -x[0] <= 100 * -s][:negatives]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(below, 1)}
    return out


def test_negatives_equal_plain_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    around = rng.normal(size=(6, 8))
    vectors = np.floor(40 * (around[rng.integers(0, 6, 700)] + 0.3 * rng.normal(size=(700, 8)))).astype(int).tolist()
    vectors[100:160] = [vectors[100]] * 60
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(700, None, rows[0][2]), (701, 1, None), (702, 1, [None] * 8), (None, 1, rows[0][2]), (703, 1, [float("nan")] * 8), (704, 2, [float("inf")] * 8)]
    rows += [(705, 1, [0.0] * 8), (706, 9, rows[0][2])] + [(710 + i, i % 2, [1.0 + i, 2.0]) for i in range(9)] + [(730, 1, []), (731, 1, []), (732, 2, [])]
    table = spark.createDataFrame([(*r, "a clashing name") for r in rows], "id long, label int, vector array<double>, rank string")
    chosen = {r[0] for r in rows if r[0] is not None and (r[0] % 9 == 0 or r[0] > 699)}
    anchors = table.where(table.id.isin(chosen))
    want = expected(rows, chosen, 5, 5, 80)
    monkeypatch.setattr(H, "_STEP", 16)
    for group, block in ((H.GROUP_ANCHORS, H.BLOCK_ROWS), (40, 300)):
        monkeypatch.setattr(H, "GROUP_ANCHORS", group)
        monkeypatch.setattr(H, "BLOCK_ROWS", block)
        got = [tuple(r) for r in H.hard_negatives(table, anchors).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert H.hard_negatives(table, anchors.limit(0)).count() == 0
    assert H.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_walk_stops_before_the_end():
    rng = np.random.default_rng(6)
    rows = np.floor(rng.normal(size=(20_000, 4)) * 100)
    seen = []

    def allowed(anchors, places):
        seen.append(len(places))
        return np.ones((len(anchors), len(places)), bool)

    anchors = np.array([[100.0, 0, 0, 0], [99, 5, 0, 0]])
    found = H.walk(anchors, rows, np.arange(20_000), allowed, [[H.Wanted(-np.inf, np.inf)]] * 2, 5)
    assert found[0][0][1].tolist() == sorted(rows @ anchors[0])[:-6:-1]
    assert sum(seen) < 5000
