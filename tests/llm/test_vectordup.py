"""Near-duplicate vectors against all pairs, on vectors made up for the test."""

import numpy as np

from verso.llm import vectordup


def expected(rows, cosine):
    """(vec_id, n_links, component_id, kept) from every pair."""
    fine = lambda v: v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    distinct = sorted({(i, lab, tuple(v)) for i, v, lab in rows if i is not None and lab is not None and fine(v)})
    unit = [np.array(v) / np.abs(v).max() for _, _, v in distinct]
    unit = [v / np.linalg.norm(v) for v in unit]
    group, links = list(range(len(distinct))), [set() for _ in distinct]
    for a in range(len(distinct)):
        for b in range(a):
            same = distinct[a][1] == distinct[b][1] and len(unit[a]) == len(unit[b])
            if same and (distinct[a][2] == distinct[b][2] or unit[a] @ unit[b] >= cosine):
                links[a].add(b)
                links[b].add(a)
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (i, _, _), g in zip(distinct, group, strict=True):
        least[g] = min(i, least.get(g, i))
    told = {d: (len(k), least[g]) for d, k, g in zip(distinct, links, group, strict=True)}
    out = []
    for i, v, lab in rows:
        n, c = told.get((i, lab, tuple(v)) if v is not None else None, (0, i))
        out.append((i, n, c, i == c))
    return out


def made_up_rows():
    r = np.random.default_rng(4)
    rows = []
    for k in range(240):  # lone vectors, chains around some of them, and copies
        v = r.standard_normal(16) + (3 if k % 5 == 0 else 0)
        rows.append((len(rows), v.tolist(), k % 3))
        for _ in range(k % 4):
            v = v + r.standard_normal(16) * 0.25
            rows.append((len(rows), v.tolist(), k % 3))
        if k % 7 == 0:
            rows += [(len(rows), v.tolist(), k % 3), (len(rows) + 1, (2 * v).tolist(), k % 3), (len(rows) + 2, v.tolist(), 1)]
    x = rows[0][1]
    return rows + [rows[0], rows[5], (5, rows[9][1], 0), (None, x, 0), (9001, x, None), (9002, None, 0), (9003, [0.0] * 16, 0), (9004, [], 0),
                   (9005, [float("nan"), *x[1:]], 0), (9006, [None, *x[1:]], 0), (9007, [1.0], 0), (9008, [2.0], 0), (9009, [-2.0], 0), (9010, [1e200, 0.0], 0), (9011, [1e190, 1e180], 0)]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, id string, size int").repartition(3)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    want = sorted(expected(rows, 0.93), key=key)
    clean = lambda found: sorted(((r.vec_id, r.n_links, r.component_id, r.kept if r.vec_id is not None else True) for r in found), key=key)
    want = [w if w[0] is not None else (None, 0, None, True) for w in want]
    assert clean(vectordup.near_vectors(df).collect()) == want
    monkeypatch.setattr(vectordup, "BLOCK", 20)  # slabs of several blocks
    assert clean(vectordup.near_vectors(df).collect()) == want
    assert any(w[1] > 2 for w in want)


def test_no_vectors(spark):
    assert vectordup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
