"""Operators on column sets: renaming, choosing by prefix and stamping lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrato.functions.text import strip_name


def quoted(name: str) -> str:
    """A column name quoted for Spark, so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from every column name and lower-case it.

    Raises ``ValueError`` before any row is produced when two names become equal, since the
    later reference to either would be ambiguous.
    """
    names = [strip_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"column names {seen[new]!r} and {original!r} both normalise to {new!r}"
            )
        seen[new] = original
    return df.toDF(*names)


def select_by_prefix(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """The key columns, then every column whose name starts with ``prefix``, in source order."""
    matching = [c for c in df.columns if c.startswith(prefix) and c not in keys]
    return df.select(*[quoted(c) for c in keys], *[quoted(c) for c in matching])


def stamp_lineage(df: DataFrame, ingestion_date: str, source: str) -> DataFrame:
    """Add the text lineage columns ``_ingestion_date`` and ``_source`` as constants."""
    return df.withColumns(
        {"_ingestion_date": F.lit(ingestion_date), "_source": F.lit(source)}
    )
