"""Turn raw documents into training tokens, one stored stage after another.

Each stage reads what the one before it kept and returns the same columns; the
last adds the tokens.  Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bpe, decontamination, line_dedup, ngram_join, quality_rules
from cardwatch.llm.columns import read_table
from cardwatch.llm.storage import stored


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and the others in one ``__kept``, safe from columns that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("__row"), *others).alias("__kept"))


def _restored(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return found.select(*[F.col(c) if c in used else F.col("__kept").getField(c).alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects; null and empty texts are among them."""
    judged = quality_rules.apply_policy(quality_rules.quality_ledger(_set_aside(docs, "text")))
    return _restored(judged.where("kept"), docs, "text")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of whole lines that occurred before; a text that was nothing else goes."""
    cleaned = line_dedup.remove_repeated_lines(_set_aside(docs, "doc_id", "text"))
    left = _restored(cleaned.where(r"n_removed_lines = 0 or text rlike '\\S'"), docs, "doc_id", "text")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold too much benchmark text."""
    marked = decontamination.mark_contamination(_set_aside(docs, "text"), read_table(spark, data_dir, "benchmark"))
    return _restored(marked.where("not contaminated"), docs, "text")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written to the shared folder.

    Further columns of ``documents`` come through unchanged, but for those that
    the encoding adds.  An empty table gives an empty one.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
