"""Language identification in two steps: the language's family, then the language in it.

Linear support vector machines tell each family from the others; within a family there is
one for each pair of languages, and the language that wins most pairs is the prediction.
Closely related languages are thus told apart by machines that need to know nothing else.

Features are the shares of hashed three-byte patterns of letters in the whole text.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.linear import linear_svm
from verso.llm.tables import table
from verso.llm.textbytes import LETTER, LOWER, cuts, text_bytes

UNKNOWN = "und"

# Families of common languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

PATTERNS = 4096
SAMPLE = 500  # labelled texts of each language to learn from, on average
_ROWS = 500  # texts whose features are held at once


def features(texts: pa.Array) -> np.ndarray:
    """A row of unit length for each text: roots of the patterns' shares (zeros without letters)."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), PATTERNS), dtype=np.float32)
    if len(data) < 3:
        return out
    letter = np.where(LETTER[data], LOWER[data], 32).astype(np.uint32)
    code = letter[:-2] * np.uint32(2654435761) + letter[1:-1] * np.uint32(2246822519) + letter[2:] * np.uint32(3266489917)
    code = ((code ^ (code >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(20)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    good = (text[:-2] == text[2:]) & ((letter[1:-1] != 32) | ((letter[:-2] != 32) & (letter[2:] != 32)))
    counts = np.bincount(text[:-2][good] * PATTERNS + code[good], minlength=out.size).reshape(out.shape)
    total = counts.sum(1, keepdims=True)
    return np.sqrt(counts / np.maximum(total, 1)).astype(np.float32)


@dataclass
class Model:
    """Families of languages, a machine for each family, and one for each pair within a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: dict[int, list[tuple[int, int, np.ndarray]]] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(language, confidence from 0 to 1) of each row of features."""
        sure = lambda margin: 1 / (1 + np.exp(-4 * margin))
        margins = x @ self.family_weights[:, :-1].T + self.family_weights[:, -1]
        family = margins.argmax(1)
        score = sure(margins.max(1))
        language = np.empty(len(x), dtype=object)
        for f, members in enumerate(self.families):
            rows = np.flatnonzero(family == f)
            won, least = np.zeros((len(rows), len(members))), np.full((len(rows), len(members)), np.inf)
            for a, b, w in self.pairs[f]:
                m = x[rows] @ w[:-1] + w[-1]
                won[:, a] += m >= 0
                won[:, b] += m < 0
                least[:, a], least[:, b] = np.minimum(least[:, a], m), np.minimum(least[:, b], -m)
            best = (won + np.tanh(np.where(np.isinf(least), 0, least)) / 2).argmax(1)
            language[rows] = np.array(members, dtype=object)[best]
            score[rows] *= sure(least[np.arange(len(rows)), best])
        return language, score


def learn(x: np.ndarray, languages: np.ndarray) -> Model:
    """Fit the machines; a language of no known family is a family of its own."""
    names = sorted(set(languages))
    family = {n: FAMILY.get(n, n) for n in names}
    families = [[n for n in names if family[n] == f] for f in sorted(set(family.values()))]
    mine = np.array([next(i for i, f in enumerate(families) if n in f) for n in languages])
    one = len(families) == 1
    weights = np.stack([np.append(np.zeros(x.shape[1]), 10.0) if one else linear_svm(x, np.where(mine == i, 1.0, -1.0)) for i in range(len(families))])
    model = Model(families, weights)
    for i, members in enumerate(families):
        model.pairs[i] = []
        for a, b in combinations(range(len(members)), 2):
            rows = np.isin(languages, [members[a], members[b]])
            model.pairs[i].append((a, b, linear_svm(x[rows], np.where(languages[rows] == members[a], 1.0, -1.0))))
    return model


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from about ``sample`` texts of each language in ``labelled`` (doc_id, text, lang).

    Rows without a letter or a language teach nothing; None if no row is left.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()  # a row for each language
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for r in counts for v in (r.lang, min(1.0, sample / r["count"]))])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    drawn = rows.where(place < share[F.col("lang")]).select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in cuts(batch.column("text"), max_rows=_ROWS):
                x = features(batch.column("text").slice(at, n)).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(at, n), pa.array([r.tobytes() for r in x], pa.binary())], names=["lang", "x"])

    found = drawn.mapInArrow(run, "lang string, x binary").toArrow()
    if not len(found):
        return None
    x = np.stack([np.frombuffer(r, dtype=np.float16) for r in found["x"].to_pylist()]).astype(np.float32)
    return learn(x, np.array(found["lang"].to_pylist(), dtype=object))


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predicted(text: Column, model: Model | None) -> Column:
    """A struct (lang, score) for each text: ``und`` and 0 if it is null or has no letter, or nothing was learned."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.arrow_udf("lang string, score double")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [model.predict(features(column.slice(at, n))) for at, n in cuts(column, max_rows=_ROWS)]
            names = [x for lang, _ in found for x in lang]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([[0.0][:0], *(s for _, s in found)]), pa.float64())], names=["lang", "score"])

    return F.when(_has_letter(text), identify(text)).otherwise(nothing)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Each row gets a result, also with a null or repeated id; ``held_out`` tells which rows
    the model may not have seen.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~_held_out()))
    held_out = F.coalesce(_held_out(), F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, predicted(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def known_language(docs: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the ``wanted`` languages, by default in any.

    Learned from the ``lang`` column of the rows themselves, but decided by the text alone. Texts
    without a letter go. If nothing can be learned, the letters alone decide. All columns stay as
    they are.
    """
    model = fit(docs.select("doc_id", "text", "lang"))
    if model is None:
        return docs.where(_has_letter(F.col("text")))
    lang = predicted(F.col("text"), model)["lang"]
    return docs.where(lang != UNKNOWN if wanted is None else lang.isin(*wanted))
