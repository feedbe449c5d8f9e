"""Row selection on expensive derived columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Callable[[Column], Column], always: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` for which ``condition`` (given the row as a struct) holds.

    A plain ``where`` on a column derived by regular expressions is pushed by
    the optimizer below the projections that compute it, with every derived
    column replaced by its full expression: the parse then runs once in the
    filter and again in the projection, and its shared parts once per
    use.  Selecting through a generator over a one-element array keeps
    the predicate above the projections, so each expression is evaluated once
    per row and the stage stays small enough for code generation.

    With ``always``, the other rows stay too, with those columns alone and
    nulls in the rest; the condition does not see these columns.
    """
    if always:
        rest = F.struct(*[c for c in df.columns if c not in always])
        return df.select(*always, F.inline_outer(F.filter(F.array(rest), condition)))
    return df.select(F.inline(F.filter(F.array(F.struct(*df.columns)), condition)))
