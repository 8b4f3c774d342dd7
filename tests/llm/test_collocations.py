"""Phrases against a plain count, on texts made up for the test."""

import random
import re
from collections import Counter

from verso.llm import collocations


def expected(rows, least, top):
    f, size = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(w)
            for n in (1, 2, 3):
                f.setdefault(lang, Counter()).update(tuple(w[i: i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, c in f.items():
        able = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in able.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in able.items()):
                continue
            score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, size[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_phrases_match_plain_counts(spark):
    r = random.Random(2)
    vocabulary = ["new", "York", "city", "the", "the", "of", "é", "x-1", "Über", "a" * 300, "0"]
    rows = []
    for i in range(160):
        text = "".join(r.choice(vocabulary) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\r\n", "."]) for _ in range(r.randint(0, 60)))
        rows.append((text + " New York City" * (i % 3), r.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", None), ("...", "fr"), ("one two", "fr"), rows[0], rows[0]]
    df = spark.createDataFrame([(i, *x, 1, "z") for i, x in enumerate(rows)], "doc_id long, text string, lang string, n int, word string").repartition(3)
    for least, top in ((3, 2000), (10, 7)):
        got = collocations.phrases(df, least, top).collect()
        assert sorted(map(tuple, got)) == expected(rows, least, top)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 4_000_000_007
    one = spark.createDataFrame([(1, "en", b"x", left), (2, "en", b"y", right)], "w long, lang string, word binary, n long")
    runs = spark.createDataFrame([(1, 2, a)], "w0 long, w1 long, a long")
    got = collocations.scored(runs, 2, one, one).first()
    assert (got.phrase, got.score) == ("x y", 10**6 * a * a // (left * right))


def test_no_phrases(spark):
    assert collocations.phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
