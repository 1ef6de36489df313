"""Joins that treat null as an ordinary key value.

Both logs carry nulls in every column, and a null user or advertiser is one
group like any other. Spark rewrites ``<=>`` join keys into hashable pairs, so
these joins still plan as hash or sort-merge joins, never as nested loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`"))
        cond = term if cond is None else cond & term
    return cond


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    cols: Sequence[str],
    how: str = "inner",
    extra: Column | None = None,
) -> DataFrame:
    """Join on ``cols`` with null equal to null; key columns appear once.

    ``extra`` is an additional condition written against the aliases ``_l``
    and ``_r``. For outer joins the key columns are taken from whichever side
    matched.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = null_safe_condition("_l", "_r", cols)
    if extra is not None:
        cond = cond & extra
    joined = l.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    right_rest = [c for c in right.columns if c not in cols]
    if how in ("full", "outer", "full_outer", "fullouter"):
        keys = [F.coalesce(F.col(f"_l.`{c}`"), F.col(f"_r.`{c}`")).alias(c) for c in cols]
    elif how in ("right", "right_outer", "rightouter"):
        keys = [F.col(f"_r.`{c}`").alias(c) for c in cols]
    else:
        keys = [F.col(f"_l.`{c}`").alias(c) for c in cols]
    left_rest = [F.col(f"_l.`{c}`").alias(c) for c in left.columns if c not in cols]
    return joined.select(*keys, *left_rest, *[F.col(f"_r.`{c}`").alias(c) for c in right_rest])


def count_distinct_with_null(col: str) -> Column:
    """Distinct values of ``col`` where a null counts as one more value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("long"))
