"""Cleaning and tokenizing: worked cases in both modes, and a character-scanning
implementation of the default rules checked against the Spark expressions on real rows."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from verso.functions import text as X
from verso.operators import grams as gr

CASES = [
    # input, mode, parsed_text, unigrams, bigrams, trigrams
    ("Red fox, blue dog runs.", "default", "red fox , blue dog runs .", "red fox blue dog runs",
     "red_fox blue_dog dog_runs", "blue_dog_runs"),
    ("Red fox, blue dog runs.", "compat", "red fox , blue dog runs", "red fox blue dog runs",
     "red_fox blue_dog dog_runs", "blue_dog_runs"),
    ("one\ntwo three", "default", "one two three", "one two three", "one_two two_three", "one_two_three"),
    ("one\ntwo three", "compat", "onetwo three", "onetwo three", "onetwo_three", ""),
    ("see [the doc](http://a.com/x) now", "default", "see the doc now", "see the doc now",
     "see_the the_doc doc_now", "see_the_doc the_doc_now"),
    ("see [the doc](http://a.com/x) now", "compat", "see [ the doc ] [ the doc ] now",
     "see the docthe doc now", "the_doc the_doc", ""),
    ("go https://a.com/x now", "default", "go now", "go now", "go_now", ""),
    ("go https://a.com/x now", "compat", "go https:a comx now", "go https:a.comx now",
     "go_https:a https:a_comx comx_now", "go_https:a_comx https:a_comx_now"),
    ("my mother-in-law can't", "default", "my mother-in-law can't", "my mother-in-law can't",
     "my_mother-in-law mother-in-law_can't", "my_mother-in-law_can't"),
    ("my mother-in-law can't", "compat", "my mother-in law can't", "my mother-in-law can't",
     "my_mother-in mother-in_law law_can't", "my_mother-in_law mother-in_law_can't"),
    ("wait...what", "default", "wait . . . what", "wait what", "", ""),
    ("wait...what", "compat", "wait . . . what", "waitwhat", "", ""),
    ("ask /r/news", "default", "ask r/news", "ask r/news", "ask_r/news", ""),
    ("ask /r/news", "compat", "ask rnews", "ask rnews", "ask_rnews", ""),
    ("a - b", "default", "a b", "a b", "a_b", ""),
    ("a - b", "compat", "a - b", "a  b", "", ""),
    ("Café über", "default", "café über", "café über", "café_über", ""),
    ("Café über", "compat", "café über", "café über", "café_über", ""),
    ("", "default", "", "", "", ""),
    ("", "compat", "", "", "", ""),
    (None, "default", None, None, None, None),
    (None, "compat", None, None, None, None),
]


@pytest.mark.parametrize("mode", ["default", "compat"])
def test_worked_cases(spark, mode):
    rows = [(i, c[0]) for i, c in enumerate(CASES) if c[1] == mode]
    df = spark.createDataFrame(rows, "i int, body string")
    out = (gr.sanitize(df, "body", ["i"]) if mode == "default" else gr.sanitize_compat(df, "body", ["i"]))
    got = {r.i: (r.parsed_text, r.unigrams, r.bigrams, r.trigrams) for r in out.collect()}
    for i, c in enumerate(CASES):
        if c[1] == mode:
            assert got[i] == c[2:], (c[0], got[i])


def test_single_steps(spark):
    df = spark.createDataFrame([("A\tB  [x](y) http://u.v/w, c D#",)], "t string")
    r = df.select(
        X.normalize_text("t").alias("n"), X.strip_markdown_links("t").alias("m"), X.remove_urls("t").alias("u")
    ).first()
    assert r.n == "a b [x](y) http://u.v/w, c d"
    assert r.m == "A\tB  x http://u.v/w, c D#"
    assert r.u == "A\tB  [x](y) , c D#"


def test_query_terms(spark):
    df = spark.createDataFrame(
        [(1, "Rain rain"), (2, 'rain!  "sun"\tDon\'t\n'), (3, None), (4, "  "), (5, "...")], "id int, q string"
    )
    got = {r.id: sorted(r.t) for r in df.select("id", X.query_terms("q").alias("t")).collect()}
    assert got == {1: ["rain"], 2: ["don't", "rain", "sun"], 3: [], 4: [], 5: []}


# ---------------------------------------------------------------------------
# An independent implementation of the default rules, scanning characters.
# ---------------------------------------------------------------------------

_WS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0     　") | {
    chr(c) for c in range(0x2000, 0x200B)
}
_PUNCT = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_SENT = set(".!?,;:")


def _alnum(ch):
    return unicodedata.category(ch)[0] in "LN"


def _strip_links(t):
    out, i = [], 0
    while i < len(t):
        if t[i] == "[":
            j = t.find("]", i + 1)
            if j != -1 and j + 1 < len(t) and t[j + 1] == "(":
                k = t.find(")", j + 2)
                if k != -1 and "]" not in t[i + 1:j]:
                    out.append(t[i + 1:j])
                    i = k + 1
                    continue
        out.append(t[i])
        i += 1
    return "".join(out)


def _strip_urls(t):
    out, i = [], 0
    while i < len(t):
        for p in ("http://", "https://"):
            if t.startswith(p, i):
                j = i + len(p)
                while j < len(t) and t[j] not in _WS | set(",;!()"):
                    j += 1
                i = j
                break
        else:
            out.append(t[i])
            i += 1
    return "".join(out)


def brute_clean(text):
    if text is None:
        return (None, None, None, None)
    t = _strip_urls(_strip_links(text.lower()))
    t = "".join(ch for ch in t if ch not in set("#$%&*+<=>@\\^_`{|}~"))
    toks, i = [], 0
    while i < len(t):
        if _alnum(t[i]):
            j = i
            while j < len(t) and _alnum(t[j]):
                j += 1
            while j + 1 < len(t) and t[j] in _PUNCT and _alnum(t[j + 1]):
                j += 1
                while j < len(t) and _alnum(t[j]):
                    j += 1
            toks.append(t[i:j])
            i = j
        elif t[i] in _SENT:
            toks.append(t[i])
            i += 1
        else:
            i += 1
    words = [w for w in toks if w not in _SENT]

    def grams(n):
        return [
            "_".join(toks[k:k + n]) for k in range(len(toks) - n + 1) if all(x not in _SENT for x in toks[k:k + n])
        ]

    return (" ".join(toks), " ".join(words), " ".join(grams(2)), " ".join(grams(3)))


# Made-up bodies for the test: links, URLs, tabs, Unicode spaces, long hyphen runs.
ODD_BODIES = [
    "[a](b) [c]d](e) [f](g(h)) x",
    "HTTPS://Big.Example/x!y http://",
    "tab\there em-space nbsp",
    "-".join(["w"] * 5000),
    "don’t “quote” «guillemets» ½ ² ³",
    "end.", ".start", "a..b", "a.-b", "x_y z",
]


def test_brute_force_agrees_on_table_rows(spark, sf001):
    data_dirs = [sf001, os.path.join(os.path.dirname(sf001), "odd")]
    for d in data_dirs:
        c = spark.read.parquet(f"{d}/comments.parquet").select("id", "body")
        extra = spark.createDataFrame([(f"odd{i}", b) for i, b in enumerate(ODD_BODIES)], "id string, body string")
        rows = c.unionByName(extra).withColumn("_k", F.monotonically_increasing_id())
        out = gr.sanitize(rows, "body", ["_k", "body"]).collect()
        for r in out:
            assert (r.parsed_text, r.unigrams, r.bigrams, r.trigrams) == brute_clean(r.body), r.body[:200]
