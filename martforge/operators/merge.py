"""Merges for immutable Parquet tables.

Parquet has no MERGE, UPDATE or DELETE. Upserts write the rows they add or change as a new version of
the table (never over the folder being read), and readers take each key's row from its newest version. Two flavours exist for the type 1 dimension:
``scd1_changes`` gives the rows one extract adds or changes, ``scd1_replay`` computes the state
after applying a whole ordered sequence of extracts in one pass. Both number new keys with
``assign_keys`` so they agree key for key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.keys import assign_keys


def absent_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source rows whose keys are new to the target; existing rows never change."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def delete_rows(target: DataFrame, selected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the rows whose keys appear in ``selected``."""
    return target.join(selected.select(*keys).distinct(), list(keys), "left_anti")


def scd1_changes(
    target: DataFrame,
    source: DataFrame,
    natural_key: str,
    key_col: str,
    attrs: Sequence[str],
    changed_at: Column,
    base_key: int,
) -> DataFrame:
    """The rows that applying one extract adds to a type 1 dimension or changes in it.

    ``source`` holds one row per natural key; of ``target`` only rows with these keys are needed. Known keys
    take the source attributes exactly (NULL overwrites a value), compared null-safely; unchanged rows are
    left out, so they keep their updated_at. New keys get keys above ``base_key`` (the current maximum, or
    0). Surrogate keys never change.
    """
    old = target.selectExpr(natural_key, key_col, *[f"`{a}` AS `_old_{a}`" for a in attrs])
    both = source.select(natural_key, *attrs).join(old, natural_key, "left")
    changed = " OR ".join(f"NOT `{a}` <=> `_old_{a}`" for a in attrs)
    columns = [key_col, natural_key, *attrs, changed_at.alias("updated_at")]
    known = both.where(f"{key_col} IS NOT NULL AND ({changed})").select(*columns)
    fresh = both.where(f"{key_col} IS NULL").select(natural_key, *attrs)
    return known.unionByName(assign_keys(fresh, natural_key, key_col, base=base_key).select(*columns))


def scd1_replay(
    versions: DataFrame,
    natural_key: str,
    seq_col: str,
    changed_at_col: str,
    key_col: str,
    attrs: Sequence[str],
    unknown_id: int,
    unknown_key: int,
) -> DataFrame:
    """State of a type 1 dimension after applying every extract in ``seq_col`` order.

    ``versions`` holds one row per (natural key, extract), including the Unknown member's seed
    row under an extract id that sorts first. Each natural key ends with its last version's
    attributes; updated_at is the ``changed_at_col`` of the last version that differed from its
    predecessor; keys follow the first extract holding the key. Returns the dimension plus
    ``first_seq``, the extract that created each row.
    """
    cur = F.struct(*[F.col(a) for a in attrs])
    w = Window.partitionBy(natural_key).orderBy(seq_col)
    prev = F.lag(cur).over(w)
    flagged = versions.withColumn("_chg", prev.isNull() | ~prev.eqNullSafe(cur))
    state = flagged.groupBy(natural_key).agg(
        F.min(seq_col).alias("first_seq"),
        F.max(F.struct(F.col(seq_col).alias("_seq"), *[F.col(a) for a in attrs])).alias("_last"),
        F.max(F.when(F.col("_chg"), F.col(changed_at_col))).alias("updated_at"),
    ).select(
        natural_key, "first_seq", *[F.col(f"_last.{a}").alias(a) for a in attrs], "updated_at"
    )
    seeded = state.where(F.col(natural_key) == unknown_id).withColumn(key_col, F.lit(unknown_key).cast("long"))
    numbered = assign_keys(
        state.where(F.col(natural_key) != unknown_id), natural_key, key_col, group_col="first_seq"
    )
    cols = [key_col, natural_key, *attrs, "updated_at", "first_seq"]
    return seeded.select(*cols).unionByName(numbered.select(*cols))
