"""Keeping the columns of documents apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHERS = "_others"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def folded(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in a single one, where no name can clash."""
    others = [_quoted(name) for name in docs.columns if name not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias(OTHERS))


def unfolded(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, from rows made of :func:`folded` ones."""
    return rows.select(*[F.col(name) if name in used else F.col(OTHERS).getField(name).alias(name) for name in docs.columns])
