"""Cleaning of a table: names, keys and whole-row duplicates. Nulls are reported, never filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrato.functions.text import normalize_code, zero_pad_key
from estrato.operators.columns import normalize_column_names
from estrato.operators.dedup import drop_exact_duplicates

# Columns holding state codes and the municipality key, normalised when present.
STATE_CODE_COLUMNS = ("sigla_uf", "uf_sigla")
MUNICIPALITY_KEY = "id_municipio"


def normalize_keys(df: DataFrame) -> DataFrame:
    """Normalise key columns that exist: state codes stripped and upper-cased, the municipality
    key stripped and zero-padded to seven characters. Null stays null."""
    changes = {c: normalize_code(F.col(c)) for c in STATE_CODE_COLUMNS if c in df.columns}
    if MUNICIPALITY_KEY in df.columns:
        changes[MUNICIPALITY_KEY] = zero_pad_key(F.col(MUNICIPALITY_KEY))
    return df.withColumns(changes) if changes else df


def clean_table(df: DataFrame) -> DataFrame:
    """Column names trimmed and lower-cased, keys normalised, NaN taken as null and exact
    duplicate rows removed, in that order. Applying it twice changes nothing."""
    return drop_exact_duplicates(normalize_keys(normalize_column_names(df)))
