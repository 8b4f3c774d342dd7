"""Text cleaning, tokenizing and n-gram expressions, built only from Spark's own functions.

Everything here returns a ``Column`` so it runs inside the JVM (regex and higher-order
array functions), never in Python. Java regular expressions are used throughout:

* ``\\p{Punct}`` is the 32 ASCII punctuation marks ``!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~``.
* ``[\\p{L}\\p{N}]`` is a Unicode letter or digit (Java's ``\\w`` is ASCII only).
* ``WHITESPACE`` lists the characters Python's ``str.isspace`` accepts, so tabs, CR, LF
  and Unicode spaces all separate words.

Two cleaning modes exist. The default (``sanitize_columns``) is the intended cleaning:
links keep their text once, URLs go before symbols are deleted, inner punctuation stays
inside words, sentence punctuation becomes its own token and n-grams never cross it.
``compat_sanitize_columns`` reproduces the legacy cleaner as it was coded, quirks
included, for side-by-side comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace: the set accepted by Python's str.isspace().
WHITESPACE_CHARS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE = "[" + WHITESPACE_CHARS + "]"
WHITESPACE_RUN = WHITESPACE + "+"

# Symbol marks the cleaner deletes outright (the slash is kept so r/news survives).
DELETED_MARKS = "#$%&*+<=>@\\^_`{|}~"

# Punctuation that stands as a token of its own: sentence and phrase ends.
SENTENCE_MARKS = [".", "!", "?", ",", ";", ":"]

# A Markdown link: '[' text without ']' ']' '(' target without ')' ')'.
MARKDOWN_LINK = r"\[([^\]]*)\]\([^)]*\)"

# A bare URL: http:// or https:// and all that follows up to whitespace or one of , ; ! ( ).
BARE_URL = r"https?://[^" + WHITESPACE_CHARS + r",;!()]*"

# A word is a run of letters and digits, possibly joined by single ASCII marks
# (can't, mother-in-law, r/news); a sentence mark is a token on its own. The
# possessive quantifier keeps the match linear on very long hyphenated runs.
TOKEN = r"[\p{L}\p{N}]+(?:\p{Punct}[\p{L}\p{N}]+)*+|[.!?,;:]"

# A whitespace-separated piece, its core (group 1) stripped of outer ASCII punctuation.
TRIMMED_PIECE = (
    r"(?<![^" + WHITESPACE_CHARS + r"])\p{Punct}*+([^" + WHITESPACE_CHARS + r"]*[^"
    + WHITESPACE_CHARS + r"\p{Punct}])\p{Punct}*+(?![^" + WHITESPACE_CHARS + r"])"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Single steps
# ---------------------------------------------------------------------------


def strip_markdown_links(text: Column | str) -> Column:
    """Replace every ``[text](target)`` by ``text``, left to right, non-overlapping."""
    return F.regexp_replace(_col(text), F.lit(MARKDOWN_LINK), F.lit("$1"))


def remove_urls(text: Column | str) -> Column:
    """Delete bare lower-case ``http://`` and ``https://`` URLs; surrounding spaces stay."""
    return F.regexp_replace(_col(text), F.lit(BARE_URL), F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace every whitespace run by one space and trim both ends."""
    return F.btrim(F.regexp_replace(_col(text), F.lit(WHITESPACE_RUN), F.lit(" ")), F.lit(" "))


def normalize_text(text: Column | str) -> Column:
    """Lowercase, delete symbol marks, turn all whitespace into single spaces, trim."""
    return collapse_whitespace(F.translate(F.lower(_col(text)), DELETED_MARKS, ""))


def prepared_text(text: Column | str) -> Column:
    """The text the tokenizer sees: lowercased, links reduced, URLs and symbols removed."""
    t = F.lower(_col(text))
    t = strip_markdown_links(t)
    t = remove_urls(t)
    return F.translate(t, DELETED_MARKS, "")


def clean_tokens(text: Column | str) -> Column:
    """Array of tokens (words and standalone sentence marks) in order; null stays null."""
    return F.regexp_extract_all(prepared_text(text), F.lit(TOKEN), F.lit(0))


def _is_word(x: Column) -> Column:
    return ~x.isin(*SENTENCE_MARKS)


def word_tokens(tokens: Column | str) -> Column:
    """Keep the word tokens of a token array."""
    return F.filter(_col(tokens), _is_word)


def ngram_array(tokens: Column | str, n: int, is_gram_token=_is_word) -> Column:
    """Runs of ``n`` consecutive tokens that all pass ``is_gram_token``, joined by ``_``.

    Windows are built by zipping the array with copies of itself shifted by 1..n-1, so
    each token array is read a fixed number of times per row (never per element). Grams
    are filtered after they are formed, so a punctuation token between two words breaks
    the run instead of being bridged.
    """
    tk = _col(tokens)
    if n == 1:
        return F.filter(tk, is_gram_token)
    windows = F.transform(tk, lambda x: F.array(x))
    for k in range(1, n):
        shifted = F.slice(tk, k + 1, F.greatest(F.size(tk), F.lit(1)))
        windows = F.zip_with(windows, shifted, lambda w, x: F.concat(w, F.array(x)))
    grams = F.transform(
        windows,
        lambda w: F.when(F.forall(w, is_gram_token), F.array_join(w, "_")),
    )
    return F.filter(grams, lambda g: g.isNotNull())


def join_tokens(tokens: Column | str) -> Column:
    """Join an array with single spaces; an empty array gives the empty string."""
    return F.array_join(_col(tokens), " ")


# ---------------------------------------------------------------------------
# The cleaning job's four strings
# ---------------------------------------------------------------------------


def parsed_text(text: Column | str) -> Column:
    return join_tokens(clean_tokens(text))


def unigrams(text: Column | str) -> Column:
    return join_tokens(word_tokens(clean_tokens(text)))


def bigrams(text: Column | str) -> Column:
    return join_tokens(ngram_array(clean_tokens(text), 2))


def trigrams(text: Column | str) -> Column:
    return join_tokens(ngram_array(clean_tokens(text), 3))


def sanitize_columns(tokens: Column | str) -> dict[str, Column]:
    """The cleaning job's four strings from a token array (see ``clean_tokens``)."""
    tk = _col(tokens)
    return {
        "parsed_text": join_tokens(tk),
        "unigrams": join_tokens(word_tokens(tk)),
        "bigrams": join_tokens(ngram_array(tk, 2)),
        "trigrams": join_tokens(ngram_array(tk, 3)),
    }


def gram_lists(tokens: Column | str) -> Column:
    """``[unigrams, bigrams, trigrams]`` as ``array<array<string>>`` from a token array."""
    tk = _col(tokens)
    return F.when(tk.isNull(), F.lit(None)).otherwise(
        F.array(word_tokens(tk), ngram_array(tk, 2), ngram_array(tk, 3))
    )


# ---------------------------------------------------------------------------
# The legacy cleaner as coded (compat mode)
# ---------------------------------------------------------------------------

# Characters the legacy first step deletes: tab, line feed and 19 ASCII marks.
COMPAT_DELETED = "\t\n#$%&*+/<=>@\\^_`{|}~"

# A mark has word characters (letters and digits; underscores are deleted before) around it, or not.
_W, _M = r"[\p{L}\p{N}]", r"\p{Punct}"

# Legacy tokens: a word with at most one mark inside; or a single mark that isn't inside a
# word and is neither the first nor the last character.
COMPAT_TOKEN = rf"{_W}+(?:{_M}{_W}+)?|(?<!^)(?:{_M}(?!{_W})|(?<!{_W}){_M})(?!\z)"

# Legacy unigrams keep only the marks inside words; those are captured.
COMPAT_MARKS = rf"(?<={_W})({_M})(?={_W})|{_M}"

# The legacy link rewrite writes the bracketed text twice.
COMPAT_LINK = r"\[([\s\S]*?)\]\([\s\S]*?\)"


def compat_prepared_text(text: Column | str) -> Column:
    """Steps 1-4 of the legacy cleaner: delete, lowercase, double links, squeeze spaces.

    The legacy URL pattern needs ``//``, which step 1 has already deleted, so URL removal
    is a no-op and is not applied.
    """
    t = F.lower(F.translate(_col(text), COMPAT_DELETED, ""))
    t = F.regexp_replace(t, F.lit(COMPAT_LINK), F.lit("[$1][$1]"))
    return F.regexp_replace(t, F.lit(WHITESPACE_RUN), F.lit(" "))


def _compat_is_word(x: Column) -> Column:
    return ~x.rlike(r"^\p{Punct}$")


def compat_sanitize_columns(text: Column | str) -> dict[str, Column]:
    """The four strings of the legacy cleaner, as coded, from ``compat_prepared_text``."""
    t = _col(text)
    tk = F.regexp_extract_all(t, F.lit(COMPAT_TOKEN), F.lit(0))
    return {
        "parsed_text": join_tokens(tk),
        "unigrams": F.regexp_replace(t, F.lit(COMPAT_MARKS), F.lit("$1")),
        "bigrams": join_tokens(ngram_array(tk, 2, _compat_is_word)),
        "trigrams": join_tokens(ngram_array(tk, 3, _compat_is_word)),
    }


# ---------------------------------------------------------------------------
# The search-side tokenizer and query terms
# ---------------------------------------------------------------------------


def trimmed_pieces(text: Column | str) -> Column:
    """Split on whitespace, trim ASCII punctuation from both ends, drop empty pieces.

    One regex pass per text: a match starts at a piece's first character, skips its
    leading marks, captures up to its last non-mark character and must end where the
    piece ends. Pieces made only of marks give no match.
    """
    return F.regexp_extract_all(_col(text), F.lit(TRIMMED_PIECE), F.lit(1))


def query_terms(query: Column | str) -> Column:
    """Distinct, lowercased, punctuation-trimmed terms of a query; null gives []."""
    terms = F.array_distinct(F.transform(trimmed_pieces(query), F.lower))
    return F.coalesce(terms, F.array().cast("array<string>"))


def compat_query_terms(query: Column | str) -> Column:
    """Terms as the legacy search coded them: lowercase, split, deduplicate, no trim."""
    pieces = F.filter(F.split(F.lower(_col(query)), WHITESPACE_RUN), lambda p: p != "")
    return F.coalesce(F.array_distinct(pieces), F.array().cast("array<string>"))


def search_mode(mode: Column | str) -> Column:
    """'or' when the raw mode equals 'or' ignoring case (no trimming), else 'and'."""
    return F.when(F.lower(_col(mode)) == "or", F.lit("or")).otherwise(F.lit("and"))
