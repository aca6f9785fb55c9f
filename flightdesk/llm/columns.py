"""Keep the columns of a table apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(docs: DataFrame, *names: str, without: str | None = None) -> tuple[DataFrame, list[Column], list[str]]:
    """``docs`` with its columns named c0, c1, ..., which clash with no name inside an operator.

    Also what selects them under their own names, but for the one named ``without``, and the new names of ``names``.
    """
    new = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    named_again = [F.col(column).alias(name) for name, column in new.items() if name != without]
    return docs.toDF(*new.values()), named_again, [new[name] for name in names]
