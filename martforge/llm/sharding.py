"""Deal documents into a fixed number of shards of near equal size, equal texts always together.

The atoms that may not be split are ranges of the text hash, so equal texts share one. There are at most
``ATOMS`` of them whatever the data's size; a binary search over their sizes finds the smallest capacity
with which a greedy pass needs no more than the given shards. The cuts are then made as near to even shares
as that capacity allows. An atom that
alone outweighs an even share of what is left, such as one text with very many copies, gets a shard for
itself first, so it cannot set the capacity of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.corpus import kept, read_table, whole_text

SHARDS = 40
#: Atoms are 1/ATOMS of the hash range each: a shard is within about shards / ATOMS of its even share.
ATOMS = 1 << 14
#: What a stored document takes besides its text.
ROW_BYTES = 16
#: Rows are numbered in cells of about this size, so that a text with many copies is not one task.
CELL_ROWS = 10_000

# Both passes are folds over the sorted atom sizes, in one row.
_ALONE = """
aggregate(
  slice(sort_array(transform(atoms, a -> struct(a.bytes, a.atom)), false), 1, {shards} - 1),
  named_struct('rest', aggregate(atoms, 0L, (s, a) -> s + a.bytes), 'shards', {shards},
               'atoms', cast(array() as array<int>), 'open', true),
  (s, a) -> if(s.open and a.bytes * s.shards > s.rest,
    named_struct('rest', s.rest - a.bytes, 'shards', s.shards - 1, 'atoms', array_append(s.atoms, a.atom), 'open', true),
    named_struct('rest', s.rest, 'shards', s.shards, 'atoms', s.atoms, 'open', false)),
  s -> s.atoms)
"""

_CAPACITY = """
aggregate(
  sequence(1, 63),
  named_struct('low', 0L, 'high', aggregate(others, 0L, (s, a) -> s + a.bytes)),
  (r, i) -> if(r.low >= r.high, r,
    if(aggregate(others, named_struct('n', 1, 'fill', 0L, 'fits', true),
         (s, a) -> if(s.fill + a.bytes <= (r.low + r.high) div 2,
           named_struct('n', s.n, 'fill', s.fill + a.bytes, 'fits', s.fits),
           named_struct('n', s.n + 1, 'fill', a.bytes, 'fits', s.fits and a.bytes <= (r.low + r.high) div 2)),
         s -> s.fits and s.n <= {shards} - size(alone)),
      named_struct('low', r.low, 'high', (r.low + r.high) div 2),
      named_struct('low', (r.low + r.high) div 2 + 1, 'high', r.high))),
  r -> r.high)
"""

# Where shards begin if they are filled up to the capacity from the last one on, the last first: an earlier
# shard may not end before, or the rest would not fit.
_LATEST = """
aggregate(reverse(others), named_struct('fill', 0L, 'next', -1, 'starts', cast(array() as array<int>)),
  (s, a) -> if(s.fill + a.bytes <= capacity,
    named_struct('fill', s.fill + a.bytes, 'next', a.atom, 'starts', s.starts),
    named_struct('fill', a.bytes, 'next', a.atom, 'starts', array_append(s.starts, s.next))),
  s -> s.starts)
"""

# Each shard ends as near as it can to its even part of the whole, but never above the capacity.
_CUTS = """
aggregate(others,
  named_struct('fill', 0L, 'before', 0L, 'shard', 1, 'cuts', cast(array() as array<int>)),
  (s, a) -> if(s.fill > 0 and (s.fill + a.bytes > capacity
      or s.shard < shards and a.atom >= coalesce(get(latest, shards - s.shard - 1), 0)
        and 2 * s.before + a.bytes >= 2 * total * s.shard / shards),
    named_struct('fill', a.bytes, 'before', s.before + a.bytes, 'shard', s.shard + 1, 'cuts', array_append(s.cuts, a.atom)),
    named_struct('fill', s.fill + a.bytes, 'before', s.before + a.bytes, 'shard', s.shard, 'cuts', s.cuts)),
  s -> s.cuts)
"""


def _cut(atoms: DataFrame, shards: int) -> DataFrame:
    """One row: the atoms with a shard of their own, and the first atom of every later shard."""
    # Written out before it is used: inside the last folds Spark would search the capacity again per atom.
    searched = kept(
        atoms.agg(F.array_sort(F.collect_list(F.struct("atom", "bytes"))).alias("atoms"))
        .select("atoms", F.expr(_ALONE.format(shards=shards)).alias("alone"))
        .select("alone", F.expr("filter(atoms, a -> not array_contains(alone, a.atom))").alias("others"))
        .select("alone", "others", F.expr(_CAPACITY.format(shards=shards)).alias("capacity"))
    )
    total = F.expr("aggregate(others, 0L, (s, a) -> s + a.bytes)")
    bounds = kept(searched.select(
        "*", F.expr(_LATEST).alias("latest"), total.alias("total"), (shards - F.size("alone")).alias("shards")
    ))
    return bounds.select("alone", F.expr(_CUTS).alias("cuts"))


def _shard(atom: Column, shards: int) -> Column:
    own = F.array_position("alone", atom)
    return F.when(own > 0, shards - own).otherwise(F.size(F.filter("cuts", lambda c: c <= atom))).cast("int")


def shard_by_bytes(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS
) -> DataFrame:
    """Per row: ``doc``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in it).

    ``size`` is the text's UTF-8 bytes plus 16, NULL read as the empty text. Repeated rows each take a slot.
    With fewer distinct texts than shards some shards stay empty; an empty table gives an empty result.
    """
    text = whole_text(text_col)
    rows = kept(
        documents.select(
            F.col(id_col).alias("doc"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
        )
    )
    atoms = kept(rows.groupBy("atom").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
    placed = atoms.crossJoin(F.broadcast(_cut(atoms, shards))).select(  # one row of cuts
        "atom", _shard(F.col("atom"), shards).alias("shard"), F.ceil(F.col("rows") / CELL_ROWS).alias("cells")
    )
    dealt = rows.join(F.broadcast(placed), "atom").withColumn(  # at most ATOMS rows
        "cell", F.pmod(F.xxhash64("doc"), F.col("cells"))
    )
    before = Window.partitionBy("shard").orderBy("atom", "cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("shard", "atom", "cell")
        .agg(F.count("*").alias("n"))
        .select("atom", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("atom", "cell").orderBy("doc", "text_crc32")
    return (
        dealt.withColumn("row", F.row_number().over(within))
        .join(offsets, ["atom", "cell"])
        .select("doc", "size", "text_crc32", "shard", (F.col("offset") + F.col("row") - 1).alias("slot"))
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40 and its place there, shards near equal in bytes."""
    placed = shard_by_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        F.col("doc").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
