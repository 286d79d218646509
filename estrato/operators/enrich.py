"""Enrichment joins: dictionary decoding, directory look-ups and key matching.

All joins are equi-joins. A side is broadcast only after its bytes have been measured
against a bound; beyond it Spark plans a shuffle join, and adaptive execution splits the
partitions of a skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrato.operators.columns import quoted

# Largest estimated size, in bytes, of a side that is shipped whole to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Overhead of one row in memory, besides its values.
ROW_OVERHEAD_BYTES = 16


def row_bytes(df: DataFrame) -> Column:
    """The bytes one row takes: 8 per value, the length of its texts, and the row's overhead."""
    size = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        if not isinstance(field.dataType, (T.NumericType, T.BooleanType, T.DatetimeType)):
            size = size + F.coalesce(F.octet_length(F.col(quoted(field.name)).cast("string")), F.lit(0))
    return size


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` fits the broadcast budget. Meant for small dimensions (a dictionary, a
    directory, an aggregated key table), never for a fact table."""
    return fit_broadcast([df], max_bytes)[0]


def fit_broadcast(dfs: Sequence[DataFrame], max_bytes: int = BROADCAST_BYTE_LIMIT) -> list[bool]:
    """For each of several dimensions, whether its rows fit ``max_bytes``. One job measures all of
    them; every task sums the bytes of its own rows, so only sums are moved."""
    if not dfs:
        return []
    parts = [df.agg(F.sum(row_bytes(df)).alias("bytes")).select(F.lit(i).alias("i"), "bytes") for i, df in enumerate(dfs)]
    sizes = {r["i"]: r["bytes"] or 0 for r in reduce(DataFrame.unionByName, parts).collect()}
    return [sizes[i] <= max_bytes for i in range(len(dfs))]


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it fits the budget, else unchanged, so that Spark
    plans a shuffle join for a larger side."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def dictionary_rows(dictionary: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """The dictionary rows of one source table's coded columns."""
    return dictionary.filter(
        (F.col("id_tabela") == F.lit(table)) & F.col("nome_coluna").isin(*columns)
    )


def dictionary_slice(
    dictionary: DataFrame,
    table: str,
    column: str,
    table_col: str = "id_tabela",
    column_col: str = "nome_coluna",
    code_col: str = "chave",
    label_col: str = "valor",
) -> DataFrame:
    """The (code, label) rows of one source table and column. Repeated entries stay."""
    return dictionary.filter(
        (F.col(table_col) == F.lit(table)) & (F.col(column_col) == F.lit(column))
    ).select(F.col(code_col).alias("code"), F.col(label_col).alias("label"))


def decode_columns(
    df: DataFrame,
    dictionary: DataFrame,
    table: str,
    columns: Sequence[str],
    max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
    broadcast: bool | None = None,
) -> DataFrame:
    """Replace each coded column by its label from the dictionary of ``table``.

    Codes compare as exact text. An unknown or null code gives a null label and the row is
    kept; a code listed n times yields n rows. Column order is kept. ``broadcast`` is the
    result of a size check made by the caller; when None, the slices are checked here.
    """
    # One size check covers every slice of this table.
    small = broadcast
    if small is None:
        small = fits_broadcast(dictionary_rows(dictionary, table, columns), max_broadcast_bytes)
    out = df
    for i, c in enumerate(columns):
        code_alias, label_alias = f"__code_{i}", f"__label_{i}"
        slice_ = dictionary_slice(dictionary, table, c).select(
            F.col("code").alias(code_alias), F.col("label").alias(label_alias)
        )
        if small:
            slice_ = F.broadcast(slice_)
        out = out.join(slice_, out[quoted(c)] == slice_[code_alias], "left")
    return out.select(
        *[
            F.col(f"__label_{columns.index(c)}").alias(c) if c in columns else F.col(quoted(c))
            for c in df.columns
        ]
    )


def directory_lookup(
    df: DataFrame,
    directory: DataFrame,
    key: str,
    directory_key: str,
    directory_name: str,
    out_col: str,
    max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
    broadcast: bool | None = None,
) -> DataFrame:
    """Add ``out_col`` from the distinct (key, name) pairs of a directory, by exact key match.

    No match or a null key gives null; a key with k distinct pairs yields k rows. The
    directory's row count bounds the number of pairs, so it is what the size check counts;
    ``broadcast`` is that check made by the caller, or None to check here.
    """
    small = broadcast
    if small is None:
        small = fits_broadcast(directory, max_broadcast_bytes)
    pairs = directory.select(
        F.col(quoted(directory_key)).alias("__dir_key"),
        F.col(quoted(directory_name)).alias(out_col),
    )
    if small:
        # A directory within the broadcast budget is de-duplicated in one task, without a
        # shuffle, and then shipped to every task.
        pairs = F.broadcast(pairs.coalesce(1).distinct())
    else:
        pairs = pairs.distinct()
    return df.join(pairs, df[quoted(key)] == pairs["__dir_key"], "left").drop("__dir_key")


def distinct_key_values(df: DataFrame, key: str, alias: str = "__ref_key") -> DataFrame:
    """The distinct values of one key column, renamed to ``alias``."""
    return df.select(F.col(quoted(key)).alias(alias)).distinct()


def orphan_rows(
    df: DataFrame,
    reference: DataFrame,
    key: str,
    reference_key: str | None = None,
    max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Rows of ``df`` whose key is not among the reference values; null matches only null."""
    ref = distinct_key_values(reference, reference_key or key)
    ref = broadcast_if_small(ref, max_broadcast_bytes)
    return df.join(ref, df[quoted(key)].eqNullSafe(ref["__ref_key"]), "left_anti")


def count_unmatched(
    df: DataFrame,
    reference: DataFrame,
    key: str,
    reference_key: str | None = None,
    max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """One row (rows, unmatched): every row counts; nothing is dropped from ``df``."""
    ref = distinct_key_values(reference, reference_key or key).withColumn(
        "__matched", F.lit(True)
    )
    ref = broadcast_if_small(ref, max_broadcast_bytes)
    marked = df.join(ref, df[quoted(key)].eqNullSafe(ref["__ref_key"]), "left")
    return marked.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("__matched").isNull()).cast("long").alias("unmatched"),
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of each key column.

    With no keys, ``right`` must be a single row (a grand total); it is joined on a constant
    key and broadcast.
    """
    if not keys:
        return left.withColumn("__one", F.lit(1)).join(
            F.broadcast(right.withColumn("__one", F.lit(1))), "__one", how
        ).drop("__one")
    renamed = right.withColumnsRenamed({k: f"__r_{i}" for i, k in enumerate(keys)})
    cond = None
    for i, k in enumerate(keys):
        term = left[quoted(k)].eqNullSafe(renamed[f"__r_{i}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{i}" for i in range(len(keys))])
