"""Column expressions on text. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more Unicode word characters; Java's plain \w is ASCII only.
WORD = r"(?U)\w+"
# A Unicode word character followed by word characters or apostrophes.
WORD_WITH_APOSTROPHES = r"(?U)\w[\w']*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_text(c: str | Column) -> Column:
    """Upper case by Unicode rules."""
    return F.upper(_col(c))


def remove_term(c: str | Column, term: str) -> Column:
    """Delete every occurrence of ``term``, even inside longer words."""
    return F.replace(_col(c), F.lit(term), F.lit(""))


def slice_text(c: str | Column, start: int, stop: int | None = None) -> Column:
    """Python-style ``text[start:stop]`` for negative ``start`` and ``stop``,
    counting Unicode code points; a short text gives the part that exists."""
    if start >= 0 or (stop is not None and stop >= 0):
        raise ValueError("slice_text takes negative positions, counted from the end")
    length = (-start if stop is None else stop - start)
    if length <= 0:
        return F.when(_col(c).isNotNull(), F.lit(""))
    return F.substring(_col(c), start, length)


def first_token(c: str | Column) -> Column:
    """The first run of non-white-space characters, NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit(r"\S+"))


def concat_text(cols: Iterable[str | Column], sep: str = " ", fill: str = " ") -> Column:
    """Join texts with ``sep`` after replacing each NULL by ``fill``, so two
    missing inputs joined by one space give three spaces."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit(fill)) for c in cols])


def differs(a: str | Column, b: str | Column) -> Column:
    """True when the values differ or either is NULL (never NULL itself)."""
    return F.coalesce(_col(a) != _col(b), F.lit(True))


def tokens(c: str | Column, pattern: str = WORD) -> Column:
    """Array of the regular-expression matches of ``pattern`` in order."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)
