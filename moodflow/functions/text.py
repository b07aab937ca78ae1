"""Text expressions: tokens, lengths, words and per-row term counts.

All of them are built-in Spark SQL expressions, so they run inside the JVM
with no Python worker and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate tokens: space, tab, line
# feed, vertical tab, form feed, carriage return (Java's ``\s``).
WHITESPACE = r"\s"

# A word for signed hashing: two or more letters, digits or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Tokenizer as Spark SQL text, so that the same rule can run as a column
# expression and as a saved pipeline stage (``SQLTransformer``).
TOKENIZE_SQL = (
    r"CASE WHEN {c} RLIKE '\\A\\s+\\z' THEN CAST(array() AS array<string>) "
    r"ELSE split(regexp_replace(lower({c}), '\\s+\\z', ''), '\\s', -1) END"
)


def tokenize_sql(column_name: str) -> str:
    """:data:`TOKENIZE_SQL` applied to the column ``column_name``."""
    return TOKENIZE_SQL.format(c=f"`{column_name}`")


def tokenize(text: str | Column) -> Column:
    """Lower-case ``text`` and split it at every white-space character.

    Leading or doubled white space gives empty tokens, which are kept; trailing
    empty tokens are dropped; ``''`` gives ``['']`` and all-white-space text
    gives ``[]``. Punctuation stays attached and no Unicode normalisation is done.
    """
    if isinstance(text, str):
        return F.expr(tokenize_sql(text))
    t = text
    trimmed = F.regexp_replace(F.lower(t), WHITESPACE + r"+\z", "")
    return (
        F.when(t.rlike(r"\A" + WHITESPACE + r"+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


def text_length(text: str | Column) -> Column:
    """Number of Unicode code points in ``text``, white space included."""
    return F.char_length(_col(text)).cast("int")


def words(text: str | Column) -> Column:
    """Maximal runs of two or more letters, digits or underscores in lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def remove_stopwords(tokens: str | Column, stop_words: Sequence[str]) -> Column:
    """Keep, in order and with repeats, the tokens not in ``stop_words`` (case-insensitive)."""
    stops = F.array(*[F.lit(w.lower()) for w in stop_words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stops, F.lower(t)))
