"""Keeps a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame


def filtered(docs: DataFrame, needed: Collection[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` keeps, with exactly the columns of ``docs``.

    While ``choose`` works, all columns but the ``needed`` ones have other
    names, so columns that it adds never replace any.
    """
    names = docs.columns
    safe = docs.toDF(*(name if name in needed else f"_column{k}" for k, name in enumerate(names)))
    return choose(safe).select(safe.columns).toDF(*names)
