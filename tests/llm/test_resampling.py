"""The weighted draw against a plain version, on rows made up for the test."""

import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import pyarrow as pa

from verso.llm import resampling


def features(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return w, w + [f"{a} {b}" for a, b in zip(w, w[1:], strict=False)]


def test_checksums_of_words_and_pairs():
    texts = ["one two, three", "", None, "é " + "x" * 300 + " y2", "a"]
    text, one, two = resampling.feature_checksums(pa.array(texts))
    for i, t in enumerate(texts):
        w, all_ = features(t)
        assert one[text == i].tolist() == [zlib.crc32(x.encode()) for x in w]
        assert [x for x in two[text == i] if x >= 0] == [zlib.crc32(x.encode()) for x in all_[len(w):]]


def test_draw_matches_plain_version(spark):
    line = "The same line stands in many texts, 12 times over"
    texts = [f"{line}\n{line}\n\n own{i} words {i % 7}\r\nand\n{line.upper()} é" for i in range(60)]
    rows = list(enumerate([*texts, None, "", "\n\n", "short", " \n one\n\ntwo \n", *texts[:3]])) + [(3, texts[3]), (None, texts[4])]
    target = ["many own words stand in texts", None, "", "12 times\nover and over"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, gain string, `row` int").repartition(4)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=500).collect()

    bucket = lambda f: zlib.crc32(f.encode()) % 500
    s, t = Counter(), Counter()
    for _, x in rows:
        s.update(map(bucket, features(x)[1]))
    for x in target:
        t.update(map(bucket, features(x)[1]))
    gain = lambda b: floor(1000 * log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    want = []
    for i, x in rows:
        w, f = features(x)
        weight = sum(map(gain, map(bucket, f))) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(f), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), len(w) >= 20])
    able = sorted((r for r in want if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {k: able[k] for k in range(len(able) * 25 // 100)}
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r)[:4] for r in got), key=key) == sorted((tuple(r[:4]) for r in want), key=key)
    assert sorted((r["rank"], r.doc_id, r.score) for r in got if r["rank"]) == [(k + 1, r[0], r[3]) for k, r in ranks.items()]


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
