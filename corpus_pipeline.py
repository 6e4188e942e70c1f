"""From raw documents to training tokens in five stages.

Quality rules, removal of repeated passages, removal of near duplicates,
mixing the sources and tokenization. Each stage works on what the one before
it kept, written to Parquet in between, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import new_work_dir
from clickmart.llm.columns import words
from clickmart.llm.line_dedup import drop_repeated_lines
from clickmart.llm.near_duplicates import group_near_duplicates
from clickmart.llm.quality_rules import apply_rules
from clickmart.llm.sentence_pieces import encode_texts
from clickmart.llm.source_mix import join_plan, plan_mix, times_taken


MIN_WORDS = 50  # as the quality rules ask
OWN_COLUMNS = ("doc_id", "text", "source")  # columns that stages work on


def _packed(docs: DataFrame) -> DataFrame:
    """The stages' own columns beside one that holds all others, whose names then can't clash with results."""
    others = [name for name in docs.columns if name not in OWN_COLUMNS]
    return docs.select(*OWN_COLUMNS, F.struct(*others).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents again."""
    return packed.select(*(name if name in OWN_COLUMNS else F.col("others")[name].alias(name) for name in columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _unpacked(apply_rules(_packed(docs)).where("kept"), docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which too few words are left for the quality rules go."""
    left = drop_repeated_lines(_packed(docs))
    return _unpacked(left.where((F.col("n_words_removed") == 0) | (F.size(words(F.col("text"))) >= MIN_WORDS)), docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    later_copies = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(later_copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).alias("size")).checkpoint()
    copies = F.explode(F.array_repeat(F.lit(0), times_taken(F.col("doc_id"))))
    taken = join_plan(_packed(docs), plan_mix(sizes)).select(*OWN_COLUMNS, "others", copies.alias("copy"))
    return _unpacked(taken, docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
