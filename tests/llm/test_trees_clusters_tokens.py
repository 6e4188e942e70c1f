"""Clusters, hash trees and token counts against plain versions. All texts and vectors are made up."""

import hashlib
import os
from itertools import batched

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.llm import centroid_clusters
from clickmart.llm.centroid_clusters import cluster_vectors, first_centroids, whole_vectors
from clickmart.llm.merkle_manifest import add_proofs, folded, row_digest, siblings_of
from clickmart.llm.token_counts import n_tokens, single_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lloyd(values, centroids, rounds):
    """One vector after the other, with Python's whole numbers."""

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for vector in values:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return [nearest(vector) for vector in values], centroids


@pytest.mark.parametrize("width", [3, 7, 20])
def test_clusters_equal_a_plain_version(spark, monkeypatch, width):
    monkeypatch.setattr(centroid_clusters, "VECTORS_AT_ONCE", 40)
    rng = np.random.default_rng(5)
    values = (rng.normal(size=(300, 7)) * 50).astype(int).tolist()
    values[100:200] = [values[0]] * 100  # a third of all rows are copies
    starts = [*values[:5], [10**6] * 7]  # the last is nearest to none and stays where it is
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "vec_id long, values array<int>, cluster string")
    found, centroids = cluster_vectors(rows.repartition(3), np.array(starts), rounds=3, width=width)
    expected, end = lloyd(values, starts, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == dict(enumerate(expected))
    assert centroids.tolist() == end


def test_vectors_that_cannot_be_compared_are_left_out(spark):
    vectors = [[1.0, -0.01], [1.0], None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e30, 1.0], [], [1.0, -0.01]]
    rows = spark.createDataFrame([(None if i == 8 else i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    whole = whole_vectors(rows, dimensions=2)
    assert [tuple(r) for r in whole.collect()] == [(0, [64, -1]), (None, [64, -1])]
    starts = first_centroids(whole, F.lit(1), k=16)
    assert starts.tolist() == [[64, -1]] * 2  # ties go to the first
    assert {tuple(r) for r in cluster_vectors(whole, starts)[0].collect()} == {(0, 0, 0), (None, 0, 0)}
    none = whole.limit(0)
    assert cluster_vectors(none, first_centroids(none, F.lit(1), k=16))[0].count() == 0


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root and each leaf's siblings, level by level."""
    nodes, proofs = leaves, [""] * len(leaves)
    under = [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for run in batched(range(len(nodes)), 8):
            for node in run:
                for leaf in under[node]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != node)
        under = [[leaf for node in run for leaf in node] for run in batched(under, 8)]
        nodes = [sha(*run) for run in batched(nodes, 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "b": 8, "é": 1}, {"a": 4700, None: 513, "c": 512, "d": 9}, dict.fromkeys("abcdefghijk", 2)])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(i if i % 97 else None, lang, f"{lang}{i}", i) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root int")
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = add_proofs(leaves.repartition(5)).withColumn("all", siblings_of(F.col("proof"))).withColumn("end", folded(F.col("leaf"), F.col("proof")))

    def leaf(doc_id, lang, text, _):
        return sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, lang, text)))

    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    ordered = {x: sorted((r[0] is not None, r[0] or 0, leaf(*r)) for r in rows if r[1] == x) for x in langs}
    trees = {x: tree([r[2] for r in ordered[x]]) for x in langs}
    root, upper = tree([trees[x][0] for x in langs])
    expected = {
        r[2]: (trees[x][0], root, proof + upper[n], root) for n, x in enumerate(langs) for r, proof in zip(ordered[x], trees[x][1], strict=True)
    }
    assert {r.leaf: (r.subroot, r.root, r["all"], r.end) for r in found.collect()} == expected


def test_repeated_rows_are_leaves_of_their_own_and_an_empty_table_stays_empty(spark):
    leaves = spark.createDataFrame([(1, None, "x")] * 3, "doc_id long, lang string, leaf string")
    assert [r.subroot for r in add_proofs(leaves).collect()] == [sha("xxx")] * 3
    assert add_proofs(leaves.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark, data_root):
    texts = [None, "", " \n\t ", "Hello, world's 12 <|endoftext|>x", "a<|startoftext|>b", "ΣΑΣ İstanbul é é Ã© ẞ", "x y z\x1cw\x85v", "日本語\U0001f600\U0001f600", "ab" * 50_000, "don't!!! we'll İx, naïve*** ªº ǅ ŉ x²", "́a b", "�"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.unionByName(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text"))
    library = Tokenizer.from_file(TOKENIZER)
    for row in docs.select("text", n_tokens(F.col("text"), TOKENIZER).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert docs.limit(0).select(n_tokens(F.col("text"), TOKENIZER)).count() == 0


def test_known_words_are_one_token():
    known = single_tokens(open(TOKENIZER, encoding="utf-8").read())
    assert {"hello", "é", "!"} <= known and "Ã©" not in known and len(known) > 20_000
