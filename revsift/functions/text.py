"""Expressions over the stored token lists.

Reviews arrive already segmented: ``words`` is the segmenter's output and no raw text is
kept. Classifiers work on *tokens*: every non-null stored word, lowercased and split again
on runs of ASCII white space, with empty pieces dropped. The same SQL text is used by the
reports and inside saved models, so training and scoring can never tokenize differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens_sql(words: str = "words") -> str:
    """Spark SQL expression for the tokens of a stored word list.

    The non-null words are joined by a space and the result is lowercased and split once
    per document: since every separator is white space and empty pieces are dropped, this
    gives exactly the pieces of each word in order, at one regular-expression pass per
    document instead of one per word. ``\\s`` is Java's ASCII white space (space, tab,
    LF, VT, FF, CR); the ideographic space U+3000 and other Unicode spaces do not split.
    Lowercasing is Unicode-aware and does not normalise, so full-width letters stay
    full-width. A null list gives no tokens.
    """
    return (
        f"coalesce(filter(split(lower(array_join(`{words}`, ' ')), "
        r"'\\s+'), t -> t != ''), CAST(array() AS array<string>))"
    )


def tokens(words: str = "words") -> Column:
    return F.expr(tokens_sql(words))


def join_words(words: Column | str = "words") -> Column:
    """The non-null words in order, joined by one space; an absent list gives ''."""
    words = F.col(words) if isinstance(words, str) else words
    return F.coalesce(F.array_join(words, " "), F.lit(""))


def tokens_duckdb_sql(words: str = "words") -> str:
    """Reference SQL (DuckDB dialect) for :func:`tokens_sql`."""
    return (
        f"coalesce(list_filter(flatten(list_transform(list_filter({words}, lambda w: w IS NOT NULL), "
        r"lambda w: string_split_regex(lower(w), '[ \t\n\x0B\f\r]+'))), lambda t: t <> ''), [])"
    )
