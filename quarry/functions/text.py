"""Text analysis as Spark column expressions.

The default analyzer lower-cases the text, then emits each Han character as its
own token and each maximal run of other Unicode letters or digits as a token.
Positions count from 0.  Null or empty text yields no tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# One Han character, or a maximal run of non-Han letters/digits (Java regex syntax).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# Tag pair wrapped around highlighted tokens.
HIGHLIGHT_PRE = '<span style="color:red">'
HIGHLIGHT_POST = "</span>"


def tokens(text: Column | str) -> Column:
    """Array of tokens of `text` (null stays null, empty gives [])."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def whitespace_tokens(text: Column | str) -> Column:
    """Alternative analyzer: lower-cased runs of non-space characters."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(r"\S+"), 0)


def literal_tokens(spark: SparkSession, text: str | None) -> list[str]:
    """Tokens of a literal query string, produced by the same JVM analyzer as
    the documents so that query and field always agree."""
    if text is None:
        return []
    row = spark.range(1).select(tokens(F.lit(text)).alias("t")).first()
    return list(row["t"] or [])


def has_token(text: Column | str, token: str) -> Column:
    """True when the analysed text holds `token`; false for null text."""
    return F.coalesce(F.array_contains(tokens(text), F.lit(token)), F.lit(False))


def wildcard_to_like(pattern: str) -> str:
    """Translate a whole-value wildcard (* any run, ? one char) to a LIKE
    pattern with `\\` as escape, so that % and _ stay literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def auto_edits(term_len: int) -> int:
    """Edits allowed for a term of this length under AUTO fuzziness."""
    if term_len <= 2:
        return 0
    if term_len <= 5:
        return 1
    return 2


def highlight_terms(text: Column | str, terms: Column) -> Column:
    """Wrap every token of `text` whose lower-cased form is in the array
    `terms` with the highlight tags, keeping the original case.  Null when no
    token is tagged."""
    return highlight_where(text, lambda token: F.array_contains(terms, F.lower(token)))


def highlight_where(text: Column | str, tagged: Callable[[Column], Column]) -> Column:
    """Wrap every token for which `tagged` is true, given its original form.

    Works token by token: the text is split into alternating token and
    separator pieces with the analyzer pattern, so a longer token that merely
    contains a term (``javascript`` for ``java``) is left alone.  Null when no
    token is tagged.
    """
    c = F.col(text) if isinstance(text, str) else text
    # Pieces: every token of the analyzer and every run of other characters.
    pieces = F.regexp_extract_all(c, F.lit(r"(?s)" + TOKEN_PATTERN + r"|(?:(?!" + TOKEN_PATTERN + r").)+"), 0)
    marked = F.transform(pieces, lambda p: F.when(tagged(p), F.concat(F.lit(HIGHLIGHT_PRE), p, F.lit(HIGHLIGHT_POST)))
                         .otherwise(p))
    return F.when(c.isNotNull() & F.exists(pieces, tagged), F.array_join(marked, ""))
