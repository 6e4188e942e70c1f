"""One function per corpus job, from a folder of Parquet tables to its result."""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import shared_root
from clickmart.llm.centroid_clusters import cluster_vectors, first_centroids, whole_vectors
from clickmart.llm.columns import words
from clickmart.llm.compression_classifier import fit_classifier
from clickmart.llm.embedding_index import group_near_vectors
from clickmart.llm.license_scan import find_licenses
from clickmart.llm.line_dedup import drop_repeated_lines
from clickmart.llm.merkle_manifest import add_proofs, folded, row_digest, siblings_of
from clickmart.llm.near_duplicates import group_near_duplicates
from clickmart.llm.quality_rules import apply_rules
from clickmart.llm.sentence_pieces import checked_piece_ids
from clickmart.llm.shard_table import assign_shards
from clickmart.llm.source_mix import join_plan, plan_mix, times_taken
from clickmart.llm.token_counts import n_tokens


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, without its text."""
    return apply_rules(read_documents(spark, data_dir)).drop("text", "lang", "source", "n_chars")


def sentence_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them restores its text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_documents(spark, data_dir).select("doc_id", checked_piece_ids(F.col("text"), model).alias("pieces"))
    n_tokens = F.coalesce(F.size("pieces.token_ids"), F.lit(0)).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "pieces.token_ids", "pieces.restored")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles."""
    return group_near_duplicates(read_documents(spark, data_dir), width=4)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select("doc_id", "n_lines_removed", "text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return find_licenses(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    docs = read_documents(spark, data_dir)
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    taken = (F.col("size") * times_taken(F.col("doc_id"))).alias("taken")
    return join_plan(sizes, plan_mix(sizes)).select("doc_id", "size", "source_size", "target", taken)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 64, that each document belongs to."""
    shards = [f"shard-{n:02d}" for n in range(64)]
    return assign_shards(read_documents(spark, data_dir).select("doc_id"), shards)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return group_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = fit_classifier(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster of 16 after three rounds, with the inertia of the cluster and of all.

    The rounds start from the vectors whose hashed ids are smallest, so
    reruns agree. Components count in whole 64ths.
    """
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    rank = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(vectors, first_centroids(vectors.where("vec_id is not null"), rank, k=16))
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    rows = [(n, inertia.get(n, 0), sum(inertia.values()), text) for n, text in enumerate(hashes)]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's digest and proof in a hash tree, checked with every third document's text changed to lower case."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    capitals = string.ascii_uppercase
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", capitals, capitals.lower())
    leaves = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        row_digest(*map(F.col, columns)).alias("leaf"),
        F.when(changed, row_digest(*map(F.col, columns[:-1]), lower)).alias("changed"),
    )
    proof = F.col("proof")
    return (
        add_proofs(leaves)
        .withColumn("proof_sha256", F.sha2(siblings_of(proof), 256))
        .withColumn("folded_root", folded(F.coalesce("changed", "leaf"), proof))
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether that is more than 2,048."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_documents(spark, data_dir).select("doc_id", n_bytes.alias("n_bytes"), n_tokens(F.col("text"), tokenizer).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > 2048)
