"""From raw documents to token ids: the corpus operators in a row.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written before the next stage reads it, so a lost executor repeats one stage at
most.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicshift.llm import jobs
from clinicshift.sinks.scratch import written

STAGES = [
    ("quality classifier", jobs.keep_good_quality),
    ("line dedup", jobs.drop_recurring_lines),
    ("near-duplicates", jobs.keep_one_of_each_group),
    ("source mixing", jobs.mix_to_weights),
    ("byte-level BPE", jobs.encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the ``documents`` under ``root``."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
