"""Find licence notices in texts with an ordered table of signature rules.

A rule is a regular expression over a text's words, a keyword that every match holds, a label
and a priority. Rules are grouped by keyword, and a text meets those whose keyword its words have. A detection inside another one of higher priority, or of the
same priority and longer, is dropped: ``gnu general public license version 3`` is one
notice, not also one of an unknown version.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.tables import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MARK = "\x01"  # no word holds it
PRIORITIES = 4
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are always reported, wherever their words stand one after another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licences with versions: label, keyword, pattern of the name, versions.
VERSIONED = [
    ("agpl", "affero", "gnu affero general public licen[cs]e", "1.0 3.0"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1.0 3.0"),
    ("lgpl", "lesser general", "gnu lesser general public licen[cs]e", "2.0 2.1 3.0"),
    ("lgpl", "library general", "gnu library general public licen[cs]e", "2.0"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("gfdl", "free documentation", "gnu free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("apache", "apache ", "apache (?:software )?licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mpl ", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("eupl", "european union public", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("cddl", "development and distribution", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("osl", "open software", "open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic licen", "artistic licen[cs]e", "1.0 2.0"),
    ("bsl", "boost software", "boost software licen[cs]e", "1.0"),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("odbl", "odbl", "odbl", "1.0"),
    ("cecill", "cecill", "cecill(?: free software)?(?: licen[cs]e)?", "1.0 1.1 2.0 2.1"),
    ("lppl", "latex", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("zpl", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
    ("php", "php licen", "php licen[cs]e", "3.0 3.01"),
    ("cc0", "cc0", "cc0", "1.0"),
    *((f"cc-{kind.replace(' ', '-')}", "cc by", f"cc {kind}", "1.0 2.0 2.5 3.0 4.0") for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")),
    *((f"cc-{label}", "creative commons", f"creative commons {name}(?: international)?(?: licen[cs]e)?", "1.0 2.0 2.5 3.0 4.0") for label, name in (
        ("by", "attribution"), ("by-sa", "attribution share ?alike"), ("by-nd", "attribution no ?deriv(?:ative)?s?"), ("by-nc", "attribution non ?commercial"),
        ("by-nc-sa", "attribution non ?commercial share ?alike"), ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?"))),
]

# Notices without a version: label, keyword, pattern.
PLAIN = [
    *(("mit", f"{name} licen", f"(?:the )?{name} licen[cs]e") for name in ("mit", "expat", "x11")),
    ("mit", "identifier mit", "spdx license identifier mit"),
    ("mit", "under mit", "under mit"),
    ("apache-2.0", "apache 2 0", "apache 2 0"),
    ("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "bsd licen", "(?:new |modified |simplified |original )?bsd licen[cs]e"),
    ("bsd-2-clause", " clause", "(?:bsd 2|2|two) clause(?: bsd)?(?: licen[cs]e)?"),
    ("bsd-3-clause", " clause", "(?:bsd 3|3|three) clause(?: bsd)?(?: licen[cs]e)?"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "isc licen", "isc licen[cs]e"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
    ("proprietary", "rights reserved", "all rights reserved"),
    ("proprietary", "and confidential", "proprietary and confidential"),
    ("gpl-or-later", "later version", "(?:gnu )?general public licen[cs]e as published by the free software foundation either version [0-9]+ of the licen[cs]e or at your option any later version"),
]


def rules() -> list[tuple[str, str, str, int]]:
    """(keyword, pattern, label, priority) of all rules, the most telling first.

    Patterns match whole words, each with the space after it. Every versioned licence gives a rule
    for each version, alone and as the terms of a grant, and one for its bare name.
    """
    out = []
    grant = "(?:is |are )?(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?"
    for label, keyword, name, versions in VERSIONED:
        for version in versions.split():
            major, minor = version.split(".")
            number = f"(?:v|version )?{major} {minor} " if minor != "0" else f"(?:v|version )?{major} (?:0 )?"
            out.append((keyword, f"{grant}{name} {number}", f"{label}-{version}", 4))
            out.append((keyword, f"{name} {number}", f"{label}-{version}", 3))
        out.append((keyword, f"{name} ", label, 2))
    out += [(keyword, f"{pattern} ", label, 2) for label, keyword, pattern in PLAIN]
    return sorted(((k, f"(?<![^ ]){p}", label, n) for k, p, label, n in out), key=lambda r: -r[3])


def _words(text: Column) -> Column:
    """How many words, of which each has a space after it."""
    return F.length(text) - F.length(F.translate(text, " ", ""))


def places(text: Column, pattern: Column) -> Column:
    """(first, n): the first word, from 0, and the number of words of each match in order."""
    marked = F.split(F.regexp_replace(text, pattern, F.lit(f"{MARK}$0")), " ")
    firsts = F.filter(F.transform(marked, lambda word, i: F.when(F.startswith(word, F.lit(MARK)), i)), lambda i: i.isNotNull())
    matched = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), _words)
    return F.zip_with(firsts, matched, lambda first, n: F.struct(first.alias("first"), n.alias("n")))


def outermost(found: Column) -> Column:
    """The detections (label, priority, first, n) that no better one contains.

    One pass in the order of their first words, the longest first. ``reach`` has, for each priority,
    where the farthest detection of this or a higher one ends; whatever ends before that is inside it.
    """
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["n"]).alias("less"), (-d["priority"]).alias("under"), d["label"].alias("label"))))
    place = lambda d: F.struct(d["first"], d["less"], d["under"])
    nothing = F.struct(
        F.array().cast("array<struct<label:string,priority:int,first:int,n:int>>").alias("kept"), F.array_repeat(F.lit(-1), PRIORITIES + 1).alias("reach"),
        F.lit(None).cast("struct<first:int,less:int,under:int>").alias("last"), F.lit(False).alias("stays"))

    def add(so_far: Column, d: Column) -> Column:
        end = d["first"] - d["less"]
        stays = F.when(so_far["last"].eqNullSafe(place(d)), so_far["stays"]).otherwise(F.get(so_far["reach"], -d["under"]) < end)
        one = F.array(F.struct(d["label"].alias("label"), (-d["under"]).alias("priority"), d["first"].alias("first"), (-d["less"]).alias("n")))
        reach = F.transform(so_far["reach"], lambda x, i: F.when(i <= -d["under"], F.greatest(x, end)).otherwise(x))
        return F.struct(F.when(stays, F.concat(so_far["kept"], one)).otherwise(so_far["kept"]).alias("kept"), reach.alias("reach"), place(d).alias("last"), stays.alias("stays"))

    return F.aggregate(ordered, nothing, add, lambda x: x["kept"])


def scan(docs: DataFrame) -> DataFrame:
    """Licence notices in each row of ``docs`` (doc_id, text).

    Words are runs of ASCII letters (case ignored), digits and non-ASCII characters.
    ``phrases`` has all places of the fixed phrases, ``notices`` the detections that no better one
    contains; both are arrays of (label, priority, first, n), with the first word counted from 0.
    Null and empty texts have no words. Each row gets a result, also with a null or repeated
    id. Other columns are ignored.
    """
    line = F.concat(F.trim(F.regexp_replace(F.translate("text", UPPER, LOWER), BETWEEN, " ")), F.lit(" "))
    count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    texts = docs.select("doc_id", count.alias("n_words"), line.alias("line"))
    kind = "array<struct<keyword:string,rules:array<struct<pattern:string,label:string,priority:int>>>>"
    names = ("pattern", "label", "priority")

    def listed(rows: list[tuple[str, str, str, int]]) -> Column:
        groups: dict[str, list[dict]] = {}
        for keyword, *rule in rows:
            groups.setdefault(keyword, []).append(dict(zip(names, rule, strict=True)))
        return F.from_json(F.lit(json.dumps([{"keyword": k, "rules": g} for k, g in groups.items()])), kind)  # one literal in the plan

    fixed = listed([(p, f"(?<![^ ]){p} ", label, 1) for p, label in PHRASES.items()])

    def found(table: Column) -> Column:
        rules_here = F.flatten(F.transform(F.filter(table, lambda g: F.contains(F.col("line"), g["keyword"])), lambda g: g["rules"]))
        rules_here = F.filter(rules_here, lambda r: F.regexp_like(F.col("line"), r["pattern"]))
        each = F.transform(rules_here, lambda r: F.transform(places(F.col("line"), r["pattern"]), lambda p: F.struct(
            r["label"].alias("label"), r["priority"].alias("priority"), p["first"].alias("first"), p["n"].alias("n"))))
        return F.coalesce(F.flatten(each), F.array().cast("array<struct<label:string,priority:int,first:int,n:int>>"))

    all_found = texts.select("doc_id", "n_words", found(fixed).alias("phrases"), found(listed(rules())).alias("all"))
    return all_found.select("doc_id", "n_words", "phrases", outermost(F.col("all")).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names; the score is that of its most telling notice."""
    found = scan(table(spark, data_dir, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(c, lambda d: d["label"]) for c in columns)))), ",")
    starts = F.transform("phrases", lambda d: d["first"].cast("long"))
    score = F.coalesce(F.array_max(F.transform(F.concat("phrases", "notices"), lambda d: d["priority"])), F.lit(0)) / 4
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"), score.alias("score"))
