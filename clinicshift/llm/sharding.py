"""Dealing documents to shards of equal size by vector bin packing.

A shard should hold its share of bytes, of tokens and of rows at once, or else
some training workers wait for others.  Documents with the same text form a
group and stay together, unless the group alone exceeds a shard's share of
anything: then its documents are dealt to parts by their ids.  Groups are placed
one after another, largest first, each in the shard where the dot product of its
sizes with what the shard has room for is highest.

Groups that are tiny against a shard are first merged to parcels by a hash of
their text, so the number of things to place depends on the number of shards and
not on the number of documents.

A null text has no bytes and no tokens; its rows are one group.  Rows of a split
group that also share their id, or have none, stay in one part.  An empty table
gives an empty table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.llm.numbering import numbered
from clinicshift.operators.sizing import broadcast_if_small
from clinicshift.sinks.scratch import written

#: Parcels a shard; groups above such a parcel's share are placed on their own.
PARCELS = 2048
#: Parts of a group that exceeds a shard's share.
PARTS = 256
#: What is balanced, and how much each counts: a group with far more rows than
#: bytes cannot suit all three, and then the bytes should still be even.
MEASURES = {"bytes": 8, "tokens": 1, "rows": 1}
WORD = r"[^\x20\x09-\x0D]+"


def measured(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, its text's hash as ``group``, the measures, and
    ``text_crc32``; the texts themselves are not needed further."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("group"),
        (F.octet_length(text) + 1).cast("long").alias("bytes"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text).alias("text_crc32"),
    )


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes`` (things by measures), largest first."""
    weights = np.array([*MEASURES.values()])
    shares = sizes / np.maximum(sizes.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    places = np.zeros(len(sizes), np.int64)
    for thing in np.lexsort([*shares.T, -shares.max(axis=1)]):
        places[thing] = shard = int(np.argmax(room @ (weights * shares[thing])))
        room[shard] -= shares[thing]
    return places


def _sums() -> list[Column]:
    return [F.sum(m).alias(m) for m in MEASURES]


def placements(measures: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """``large`` groups with the number of their ``parts``, and the ``shard`` of
    every part and parcel (``thing, part``)."""
    spark = measures.sparkSession
    groups = measures.groupBy("group").agg(*_sums())
    totals = measures.agg(*_sums()).first()
    share = F.greatest(*[F.col(m) / F.lit(max(totals[m] or 0, 1)) for m in MEASURES])
    parts = F.when(share > 1 / shards, PARTS).otherwise(1)
    large = written(groups.where(share > 1 / (shards * PARCELS)).select(F.col("group").alias("large"), parts.alias("parts")), "large-groups")
    things = in_parcels(measures, large, shards).groupBy("thing", "part").agg(*_sums()).orderBy("thing", "part").toPandas()
    places = pack(things[list(MEASURES)].to_numpy(np.float64), shards)
    rows = zip(things["thing"].tolist(), things["part"].tolist(), places.tolist(), strict=True)
    return large, spark.createDataFrame(list(rows), "thing long, part int, shard int")


def in_parcels(measures: DataFrame, large: DataFrame, shards: int) -> DataFrame:
    """``measures`` with what each document is placed with: a part of its group
    (``thing`` is the group, ``part`` counts from 0) or a parcel (``part`` is -1)."""
    joined = measures.join(broadcast_if_small(large) or large, F.col("group") == F.col("large"), "left")
    thing = F.coalesce("large", F.pmod("group", F.lit(shards * PARCELS)))
    part = F.when(F.col("large").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("parts"))).cast("int")
    return joined.select(*measures.columns, thing.alias("thing"), part.alias("part"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``bytes``, ``tokens``, ``text_crc32``, ``group``, ``shard``
    (from 0) and ``slot``, the document's place in its shard, from 0 without gaps."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    measures = written(measured(docs), "document-sizes")
    large, places = placements(measures, shards)
    places = places.select(F.col("thing").alias("__thing"), F.col("part").alias("__part"), "shard")
    same = (F.col("thing") == F.col("__thing")) & (F.col("part") == F.col("__part"))
    dealt = in_parcels(measures, large, shards).join(broadcast_if_small(places) or places, same)
    dealt = dealt.select("doc_id", "bytes", "tokens", "text_crc32", "group", "shard")
    return numbered(dealt, ["shard"], ["doc_id", "group"], "slots").withColumnRenamed("number", "slot").drop("total")


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """``docs`` written as Parquet under ``path``, one folder ``shard=N`` each.
    Rows that share id and text go to the same shard."""
    places = assign_shards(docs, shards).select(F.col("doc_id").alias("__id"), F.col("group").alias("__group"), "shard").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__group"))
    kept = [c for c in docs.columns if c != "shard"]
    dealt = docs.select(kept).join(places, same).select(*kept, "shard")
    dealt.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
