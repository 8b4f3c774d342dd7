"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from verso.llm import decontamination, language, licenses, lines, neardup, neighbours, packing, repeats, sharding, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, `component` string, `of` string"
ODD = [(None, None), (None, "no id"), (9001, ""), (9002, "   \n "), (9003, "one"), (9003, "one"), (9004, "ÄÖ é 日本 ½"), (9005, "!!! ???")]


@pytest.fixture(scope="module")
def rows():
    """Random sentences with exact copies, edited copies, shared passages, and odd rows."""
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(900)]
    text = lambda n: " ".join(r.choices(vocabulary, k=n))
    out = [(i, text(r.randint(1, 160))) for i in range(60)]
    passage = text(90)
    out += [(100 + i, f"{text(40)} {passage}\n{text(30)}") for i in range(6)]
    original = text(120)
    for i in range(25):
        words = original.split()
        for _ in range(i % 9):
            words[r.randrange(len(words))] = "edited"
        out.append((200 + i, " ".join(words)))
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i else None, "en", "x", "y") for i, t in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(found):
    return sorted((tuple(r) for r in found), key=repr)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    sets = []
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", low(t))
        sets.append((i, {tuple(w[k: k + 4]) for k in range(max(1, len(w) - 3))} if w else set()))
    group = list(range(len(sets)))
    for _ in range(len(sets)):  # spread the smallest number along links
        before = list(group)
        for a in range(len(sets)):
            for b in range(a):
                x, y = sets[a][1], sets[b][1]
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    name = {}
    for (i, x), g in zip(sets, group, strict=True):
        if x and i is not None:
            name[g] = min(i, name.get(g, i))
    want = [(i, len(x), name.get(g) if x else i) for (i, x), g in zip(sets, group, strict=True)]
    assert ordered(neardup.near_duplicates(docs, shingle=4).drop("kept").collect()) == ordered(want)
    assert neardup.one_of_each_group(docs).columns == docs.columns
    assert neardup.near_duplicates(nothing).count() == 0


def test_blocks_of_short_texts_are_bounded_and_hold_every_pair(spark):
    n = 10_000
    rows = spark.range(n).select(F.lit(0).cast("long").alias("hub"), "id", F.greatest("id", F.lit(99)).alias("component"), F.lit(10).cast("long").alias("n"), F.lit(b"").alias("set"))
    sides = neardup._blocked(rows).groupBy("i", "j").pivot("side", [0, 1]).count().collect()
    assert max(max(r["0"], r["1"]) for r in sides) < 1.2 * neardup.BLOCK_TEXTS
    assert sum(r["0"] * r["1"] for r in sides) == (n - 100) * n


def test_repeated_strings_match_brute_force(docs, rows, nothing):
    length, texts = 200, [(i, (t or "").encode()) for i, t in rows]
    count = Counter(b[k: k + length] for _, b in texts for k in range(len(b) - length + 1))
    want = []
    for i, b in texts:
        gone = {x for k in range(len(b) - length + 1) if count[b[k: k + length]] > 1 for x in range(k, k + length)}
        want.append((i, len(b), len(gone), bytes(c for k, c in enumerate(b) if k not in gone)))
    got = repeats.remove_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    assert ordered((a, b, c, bytes(d)) for a, b, c, d in got) == ordered(want)
    assert any(w[2] for w in want) and repeats.remove_repeats(nothing, length).count() == 0


def test_benchmark_hits_match_brute_force(spark, docs, rows, nothing):
    items = [(1, rows[60][1][-80:]), (2, "ONE"), (3, None), (None, "no id"), (4, rows[3][1]), (4, rows[3][1]), (5, "")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    windows = {}
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k: k + 10]), set()).add(i)
    want = []
    for i, t in rows:
        w, hit, named = split(t), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k: k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    named |= of
        want.append((i, len(w), len(hit), sorted(str(x) for x in named if x is not None)))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert ordered(decontamination.benchmark_hits(docs, table).collect()) == ordered(want)
    assert decontamination.without_benchmark(docs, table).count() == sum(not w[2] for w in want)
    assert decontamination.without_benchmark(docs, table.limit(0)).count() == len(rows)
    assert decontamination.benchmark_hits(nothing, table).count() == 0


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    for text in ["it's 'LL  x\n\n ", " ½ Ⅷ日本", "a" * 900 + " " * 900, "\x00é"]:
        assert packing.encoding(path).encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids
    got = packing.pack(docs, path, sequence=128, quantum=16).toPandas().sort_values(["sequence_id", "offset"])
    place = (got.sequence_id * 128 + got.offset).to_numpy()
    assert (place == np.concatenate([[0], got.length.cumsum()[:-1]])).all()
    assert (got.offset + got.length <= 128).all()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows if i is not None}
    for r in got[got.doc_id.notna()].itertuples():
        piece = np.array(ids[int(r.doc_id)][r.start: r.start + r.length], dtype="<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
    assert got.length.sum() == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert packing.pack(nothing, path).count() == 0


def test_added_tokens_are_single_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    text = "one  <|endoftext|>\n\n two<|endoftext|><|endoftext|> "
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, packing.END], dtype="<u4")
    got = packing.pack(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string"), path).collect()
    assert [(r.doc_tokens, r.ids_crc32) for r in got] == [(len(ids), zlib.crc32(ids.tobytes()))]


def test_quanta_are_served_once_and_in_turn_beyond_64_bits():
    for lengths in (np.array([1000, 37, 0, 5]), np.array([7 * 10**12 + 5, 3 * 10**12])):
        n = -(-lengths // 16)
        for q in np.flatnonzero(n):
            k = np.arange(min(n[q], 50)) + max(0, n[q] - 50)
            at = packing.served_before(k, np.full(len(k), q), lengths, 16)
            own = int(n[q])
            exact = []
            for odd in (2 * int(x) + 1 for x in k):
                due = [min(int(m), max(0, -(-(odd * int(m) - own + int(o < q)) // (2 * own)))) for o, m in enumerate(n)]
                exact.append(sum(min(int(size), 16 * d) for size, d in zip(lengths, due, strict=True)))
            assert at.tolist() == exact


def packed(spark, rows, **options):
    """(source, start, length, place) of all pieces in their order, in sequences of 128 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    got = packing.pack(docs, path, sequence=128, quantum=16, **options).toPandas()
    got["place"] = got.sequence_id * 128 + got.offset
    got = got.sort_values("place")
    assert (got.place.to_numpy() == np.concatenate([[0], got.length.cumsum()[:-1]])).all()
    pieces = got.sort_values(["doc_id", "start"])
    by_doc = pieces.groupby("doc_id").length
    assert (by_doc.transform("sum") == pieces.doc_tokens).all() and by_doc.ngroups == len(rows)
    assert (by_doc.cumsum() - pieces.length == pieces.start).all()
    return got


def test_thousands_of_sources_keep_to_their_shares(spark):
    r = random.Random(6)
    size = lambda s: 9000 if s == 0 else 900 if s < 10 else r.randint(1, 40)
    rows = [(s, "a " * size(s), f"site{s}") for s in range(3000)]
    rows += [(3000 + s, "b " * r.randint(1, 30), f"site{s}") for s in range(0, 3000, 3)]
    got = packed(spark, rows)
    total, small = got.length.sum(), ~got.source.isin([f"site{s}" for s in range(10)])
    for part in [got.source == f"site{s}" for s in range(10)] + [small]:
        served = (got.length * part).cumsum()
        due = served.iloc[-1] * (got.place + got.length) / total
        assert (served - due).abs().max() <= 3 * 16


def test_given_shares_fill_every_window_until_a_source_runs_dry(spark):
    rows = [(i, "a " * 400, "web" if i % 10 else "books") for i in range(100)]
    got = packed(spark, rows, shares={"web": 0.5, "books": 0.5})
    books = got[got.source == "books"]
    end = (books.place + books.length).max()
    early = got[got.place < end]
    served = (early.length * (early.source == "books")).cumsum()
    assert (served - (early.place + early.length) / 2).abs().max() <= 2 * 16 and end < 0.3 * got.length.sum()


def test_shards_differ_by_one_row_and_few_rows_move(docs, rows, nothing):
    got = sharding.shard(docs, 4).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and len(got) == len(rows)
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sharding.shard(nothing).count() == 0


def test_recurring_lines(spark, nothing):
    footer = "posted on day {1} by {0} in the old town hall near the river bank today"
    data = [(1, "a first line of its own\n" + footer.format("ann", 3)), (2, "a second line of its own\n" + footer.format("bob", 14)), (3, "short\nshort"), (4, "short"), (None, None), (5, "")]
    df = spark.createDataFrame([(i, t, "x") for i, t in data], "doc_id long, text string, who string")
    got = {r.doc_id: r for r in lines.drop_recurring_lines(df).collect()}
    assert got[1].text == data[0][1] and got[2].text == "a second line of its own" and got[2].lines_dropped == 1
    assert got[3].text == "short\nshort" and got[4].text == "short" and got[None].text is None and got[5].text == ""
    assert lines.without_recurring_lines(nothing).count() == 0


def test_short_lines_recur_across_documents(spark):
    texts = ["All rights reserved.\none", "two\nall rights reserved.", "all rights  reserved.\nthree\nfour\nfour\nfour", "page 1\nfour", "page 2", "page 3"]
    got = lines.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "two", "three\nfour\nfour\nfour", *texts[3:]]


def test_lines_of_figures_recur_only_as_they_are(spark):
    long = " ".join(str(i) for i in range(20))
    texts = ["1 2 3 4 5\nrain 7 8 9\n" + long, "1 2 3 4 6\nrain 7 8 10\n" + long + "0", "own\n1 2 3 4 5\n" + long, "page 3 of 10", "page 4 of 10\nown"]
    got = lines.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [*texts[:2], "own", texts[3], "own"]


def test_nearest_match_all_pairs(spark):
    r = np.random.default_rng(1)
    x = r.standard_normal((600, 24))
    x[100:160] = x[3]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 24), (702, [float("nan")] * 24), (None, x[0].tolist()), (703, [])]
    got = neighbours.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    found = 0
    for q in range(0, 600, 20):
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        found += len({r.vec_id for r in got if r.query_id == q} & set(best))
    assert len(got) == 150 and found >= 0.9 * 150


def test_license_notices(spark, nothing):
    texts = ["Under the GNU General Public License, version 3.", "CC BY-NC 4.0 and cc-by", "MIT License; Apache License 2.0", None, "", "nothing here", "xcc by"]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    places = [[(p.label, p["first"]) for p in r.phrases] for r in got]
    assert places == [[("gpl", 2)], [("cc-by", 0), ("cc-by", 6)], [("apache", 2), ("mit", 0)], [], [], [], []]
    labels = [{n.label for n in r.notices} for r in got]
    assert labels[0] == {"gpl-3.0"} and "cc-by-nc-4.0" in labels[1] and {"mit", "apache-2.0"} <= labels[2] and not any(labels[3:])
    assert [r.n_words for r in got] == [8, 8, 6, 0, 0, 2, 2] and licenses.scan(nothing).count() == 0


def test_license_notices_need_no_other_hint(spark):
    notices = {
        "Released under CC0 1.0": "cc0-1.0", "Distributed under BSD 3-Clause": "bsd-3-clause", "WTFPL version 2": "wtfpl", "CeCILL 2.1": "cecill-2.1",
        "proprietary and confidential": "proprietary", "all\nrights reserved": "proprietary", "in the public\ndomain": "public-domain",
        "Creative\nCommons Attribution 4.0": "cc-by-4.0", "the Expat License": "mit", "X11 licence": "mit",
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "released under MIT": "mit", "ODbL 1.0": "odbl-1.0",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    }
    got = licenses.scan(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [{n.label for n in r.notices} for r in got] == [{label} for label in notices.values()]


def test_license_notices_match_all_rules_and_all_pairs(spark):
    r = random.Random(2)
    names = ["gnu general public license", "version 3", "v2 0", "licensed under the", "apache license", "mit license", "cc by", "sa", "4 0", "2 0", "bsd", "3 clause", "license", "lgpl", "word", "under mit"]
    texts = [" ".join(r.choices(names, k=r.randint(1, 40))) for _ in range(60)]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in got:
        line, found = texts[row.doc_id] + " ", []
        for _, pattern, label, priority in licenses.rules():
            found += [(line[: m.start()].count(" "), m[0].count(" "), priority, label) for m in re.finditer(pattern, line)]
        inside = lambda d, e: e[0] <= d[0] and e[0] + e[1] >= d[0] + d[1] and (e[2], e[1]) > (d[2], d[1])
        assert sorted((d["first"], d["n"], d["priority"], d["label"]) for d in row.notices) == sorted(d for d in found if not any(inside(d, e) for e in found))


def test_ten_thousand_notices_in_one_text(spark):
    text = "word released under the mit license " * 10000
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()[0]
    assert [(p["first"], p["n"]) for p in row.phrases] == [(6 * i + 4, 2) for i in range(10000)] and len(row.notices) == 10000


def test_held_out_languages_and_toxicity(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    found = language.document_languages(spark, path).where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found > 0.95
    labels = spark.read.parquet(f"{path}/labels.parquet").where("toxic IS NOT NULL")
    assert toxicity.document_toxicity(spark, path).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_texts_without_letters_have_no_language(docs, nothing):
    model = language.fit(docs)
    got = {r.text: r.p.lang for r in docs.select("text", language.predicted(F.col("text"), model).alias("p")).collect()}
    assert got[None] == got[""] == got["!!! ???"] == "und" and got["one"] == "en"
    assert language.fit(nothing) is None


def test_texts_with_letters_stay_if_no_language_is_given(docs, rows):
    got = language.known_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert ordered(got.select("doc_id", "text").collect()) == ordered(r for r in rows if any(c.isalpha() for c in r[1] or ""))


def test_hidden_words_are_restored():
    triples = np.zeros((28,) * 3)
    for word in ["moron", "loser", "scum", "clown", "trash"] * 20:  # insults stand for what filters look for
        c = [0, 0, *(ord(x) - 96 for x in word), 0]
        for a, b, d in zip(c, c[1:], c[2:], strict=False):
            triples[a, b, d] += 1
    restore = toxicity.Channel.learn(triples).restore
    assert [restore(w) for w in ("m0r0n", "looooser", "s c u m", "tr4$h", "c.l.o.w.n")] == ["moron", "loser", "scum", "trash", "clown"]
    start, end, _ = toxicity.hidden(*toxicity.text_bytes(pa.array(["a m0r0n b", "see s c u m now", None])))
    assert len(start) == 2


def test_words_hidden_at_their_end_by_doubling_or_by_spaces_are_found():
    triples = np.zeros((28,) * 3)
    for word in ["moron", "idiot", "ass", "scum"] * 20:  # made up for the test: insults stand for what filters look for
        c = [0, 0, *(ord(x) - 96 for x in word), 0]
        for a, b, d in zip(c, c[1:], c[2:], strict=False):
            triples[a, b, d] += 1
    restore = toxicity._restorer(toxicity.Channel.learn(triples))
    texts = ["idio7", "a55", "mmoorroonn", "a s s", "s  c  u  m", "fine!"]
    plain = ["idiot", "ass", "moron", "ass", "scum", "idiot"]
    found, wanted = (toxicity.features(pa.array(x), restore) for x in (texts, plain))
    sets = lambda f: [set(f[1][f[0] == i].tolist()) for i in range(len(texts))]
    word = [{int(toxicity.Spans(np.frombuffer(w.encode(), dtype=np.uint8)).hash(np.array([0]), np.array([len(w)]))[0])} for w in plain]
    assert [w <= f for w, f in zip(word, sets(found), strict=True)] == [True] * 5 + [False]
    assert all(w <= f for w, f in zip(word, sets(wanted), strict=True))


def test_common_values_of_two_sides_match_set_intersections():
    rng = np.random.default_rng(3)
    shared = np.arange(400, dtype=np.uint64)  # in most sets, so counted by matrix products; the others are rare
    sides = [[np.union1d(rng.choice(shared, 300, replace=False), rng.integers(1000, 9000, n, dtype=np.uint64)) for n in sizes] for sizes in ([50] * 30, [0, 900] * 20)]
    expected = [[len(np.intersect1d(a, b)) for b in sides[1]] for a in sides[0]]
    assert neardup.shared_counts(*sides).tolist() == expected
