"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

# Words are runs of anything but ASCII white space; ``bytes.split()`` cuts at the same places.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    The optimizer may copy an expression into every place that names it, also
    into the body of a function that runs per array element. A lambda variable
    is never copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back; far smaller there than a checkpoint."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def attach(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left",
           broadcast_rows: int = 200_000) -> DataFrame:
    """Join wide ``rows`` with a narrow ``lookup`` that is unique in ``on``.

    ``lookup`` is counted first. Up to ``broadcast_rows`` rows it is copied to
    every executor, so the wide side stays where it is; beyond that both sides
    are shuffled. The result is the same.
    """
    lookup = checkpointed(lookup)
    if lookup.count() <= broadcast_rows:
        lookup = F.broadcast(lookup)
    return rows.join(lookup, list(on), how)
