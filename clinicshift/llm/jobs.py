"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, root)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinicshift.llm import byte_bpe, clustering, language_model, line_templates, mixing, near_duplicates as duplicates, neighbours, quality_model, quality_rules, repeated_passages as passages, sharding, warc
from clinicshift.operators.sizing import broadcast_if_small
from clinicshift.sinks.scratch import fresh_folder, written

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The ranks in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the learned rules' verdict on every document."""
    return quality_rules.judge(table(spark, root, "documents"), table(spark, root, "labels"))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of ids and bytes."""
    ranks = rank_file(tokenizer_dir)
    return byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(table(spark, root, "documents"), ranks), ranks))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that a document is of good quality."""
    return quality_model.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, globally shuffled."""
    return mixing.mix_sources(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as deduplicated WARC archives and read back."""
    path = fresh_folder(spark, "warc")
    warc.write_archives(table(spark, root, "pages"), path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.page_records(warc.read_archives(spark, path))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(table(spark, root, "embeddings"))


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines whose template recurs across the corpus."""
    return line_templates.drop_recurring(table(spark, root, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the group of near-duplicates that each belongs to:
    three-word shingles, of which 85% must agree."""
    return duplicates.near_duplicates(table(spark, root, "documents"), size=3, percent=85)


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How probable a language model finds each text; a seventh of the
    documents is held out of its training."""
    return language_model.score_texts(table(spark, root, "documents"), quality_model.fold("doc_id", 7) == 2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return passages.digests(passages.remove_repeats(table(spark, root, "documents")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, of 16 with nearly equal bytes, and slot."""
    shards = sharding.assign_shards(table(spark, root, "documents"))
    growth = F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", growth, "tokens")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings dealt to 16 clusters around centroids."""
    return clustering.cluster(table(spark, root, "embeddings"))


def _row_id(docs: DataFrame) -> Column:
    """The id of each row; a missing one is derived from the text, so that rows
    without an id can be told apart and removed."""
    derived = F.xxhash64("text").bitwiseOR(F.lit(-(2**63)))
    return F.coalesce("doc_id", derived.cast("string") if docs.schema["doc_id"].dataType == StringType() else derived)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` except those whose :func:`_row_id` is in ``ids``."""
    ids = written(ids.select(F.col("doc_id").alias("__id")), "left-out")
    return docs.join(broadcast_if_small(ids) or ids, _row_id(docs) == F.col("__id"), "left_anti")


def _keeping(name: str, stage: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """``stage`` applied to ``docs``, which may have a column called ``name`` as the stage's result has."""
    found = stage(docs.withColumnRenamed(name, f"__own_{name}"))
    return found.drop(name).withColumnRenamed(f"__own_{name}", name)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: documents that the quality classifier does not reject."""
    scores = quality_model.score_quality(docs.withColumn("doc_id", _row_id(docs)), table(spark, root, "labels"))
    return _without(docs, scores.where("predicted = 0"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: documents without boilerplate lines; those of nothing else go.
    A column ``n_chars`` follows the text."""

    def cut(docs: DataFrame) -> DataFrame:
        left = line_templates.drop_recurring(docs).where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        if "n_chars" not in docs.columns:
            return left
        return left.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))

    return _keeping("lines_dropped", cut, docs).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: one document of each group of near-duplicates."""
    found = written(duplicates.near_duplicates(docs.withColumn("doc_id", _row_id(docs))).select("doc_id", "kept"), "duplicate-marks")
    left = _without(docs, found.where(~F.col("kept")))
    # Rows with the same id are not told apart above.  Where there are any, equal texts among them stay once.
    repeated = written(found.where("kept").groupBy(F.col("doc_id").alias("__id")).count().where("count > 1").select("__id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    ids = broadcast_if_small(repeated) or repeated
    again, single = (left.withColumn("__row", _row_id(docs)).join(ids, F.col("__row") == F.col("__id"), how) for how in ("left_semi", "left_anti"))
    return single.unionByName(again.dropDuplicates(["__row", "text"])).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: documents repeated so that small sources weigh more, shuffled."""
    return _keeping(mixing.COPY, mixing.mix_sources, docs).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: token ids of every document."""
    return byte_bpe.encode(docs, rank_file())
