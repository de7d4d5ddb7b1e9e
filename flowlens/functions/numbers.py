"""Banding and exact decimal ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half up to ``scale`` places on the exact ratio.

    Integer arithmetic avoids binary-double artefacts: 29/200 gives 0.15.
    NULL when the denominator is 0 or NULL.
    """
    unit = 10**scale
    a = numerator.cast("long")
    b = denominator.cast("long")
    scaled = F.floor((F.lit(2 * unit) * a + b) / (F.lit(2) * b))
    return F.when(b != 0, (scaled / F.lit(unit)).cast("double"))


def band(value: Column, edges: Sequence[float], labels: Sequence[str], default: str | None = None) -> Column:
    """Label of the first edge that ``value`` exceeds, scanning edges in the given order.

    ``band(c, [170, 160, 150], ["A", "B", "C"], "D")`` is A above 170, B above 160, ...
    """
    expr = None
    for edge, label in zip(edges, labels, strict=True):
        expr = F.when(value > edge, F.lit(label)) if expr is None else expr.when(value > edge, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr
