"""Text quality from compression.

Two zstandard dictionaries are built, from good and from bad labelled texts.
A text compresses better with the dictionary of its own kind; the difference
of the two sizes, divided by the text's length, is calibrated to a score.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.config import shared_root

DICTIONARY_BYTES = 110_000
PIECE_BYTES = 1000  # compressed on its own, so that the dictionary counts as much at the end of a text as at its start
LEVEL = 3


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**options)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **options)


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the line that turns a difference in size into log odds."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def difference(self, text: str | None) -> float:
        """How many bytes the good dictionary saves against the bad one, for each byte of text."""
        raw = (text or "").encode()
        saved = 0
        good, bad = _compressor(self.good), _compressor(self.bad)
        for piece in _pieces(raw):
            saved += len(bad.compress(piece)) - len(good.compress(piece))
        return saved / (len(raw) + 50)

    def log_odds(self, text: Column) -> Column:
        """For each text, ``difference`` on the calibrated line."""
        model = self

        @F.arrow_udf("double")
        def measured(texts: pa.Array) -> pa.Array:
            return pa.array([model.difference(text.as_py()) * model.slope + model.offset for text in texts], pa.float64())

        return measured(text)

    def score(self, text: Column) -> Column:
        """The chance, 0 to 1, that a text is good; a null text counts as an empty one."""
        return 1 / (1 + F.exp(-F.greatest(F.least(self.log_odds(text), F.lit(500.0)), F.lit(-500.0))))


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    pieces = [piece for text in texts for piece in _pieces(text.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _calibrated(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression, with a slight pull of the slope towards zero."""
    scale = np.abs(x).mean() or 1.0
    inputs, line = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (weight * (good - chance)) - [1e-3 * line[0], 0]
        bend = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + np.eye(2) * 1e-3
        line = line + np.linalg.solve(bend, slope)
    return float(line[0] / scale), float(line[1])


def _within(sizes: list[tuple[int, int]], most: int) -> list[int]:
    """Ids of (id, size) whose sizes add up to ``most`` at most, first come first served; of one at least."""
    chosen, total = [], 0
    for key, size in sizes:
        if total + size <= most:
            chosen.append(key)
            total += size
    return chosen or [min(sizes, key=lambda x: x[1])[0]]


def fit_classifier(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1500, dictionary_bytes: int = 16_000_000) -> CompressionClassifier:
    """Learn from at most ``rows_per_label`` documents of each label, whole texts throughout.

    ``labels`` has ``doc_id`` and ``good`` (boolean). The rows are chosen by
    a hash of their id, so that reruns agree. Two thirds build the
    dictionaries, as far as ``dictionary_bytes`` of text for each label allow;
    these texts are all that reaches the driver. The rest calibrates the
    score and is measured in tasks, weighted by how frequent the labels are.

    Repeated documents count as often as they occur. Without labelled texts of
    both kinds, as in an empty table, every text gets the same score.
    """
    shared_root(docs.sparkSession)
    labels = labels.select("doc_id", "good").where("good is not null and doc_id is not null")
    frequency = {row["good"]: row["count"] for row in labels.groupBy("good").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("good") == good).orderBy(order, "doc_id").limit(rows_per_label) for good in (True, False)]
    chosen_ids = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select("doc_id", "text").join(chosen_ids, "doc_id").where("text != ''").checkpoint()
    sizes: dict[bool, list[tuple[int, int]]] = {True: [], False: []}
    for row in sorted(rows.select("doc_id", F.octet_length("text").alias("size"), "good").collect()):
        sizes[row["good"]].append((row["doc_id"], row["size"]))
    if not sizes[True] or not sizes[False]:
        good = frequency.get(True, 0) + 1
        return CompressionClassifier(b"", b"", 0.0, float(np.log(good / (frequency.get(False, 0) + 1))))
    dictionaries = {}
    for good, found in sizes.items():
        build = _within([x for i, x in enumerate(found) if i % 3 != 2], dictionary_bytes)
        texts = rows.where((F.col("good") == good) & F.col("doc_id").isin(build)).select("doc_id", "text").collect()
        dictionaries[good] = _dictionary([row["text"] for row in sorted(texts)])
    model = CompressionClassifier(dictionaries[True], dictionaries[False], 1.0, 0.0)
    check = [key for found in sizes.values() for key, _ in found[2::3] or found]
    measured = sorted(rows.where(F.col("doc_id").isin(check)).select("good", model.log_odds(F.col("text"))).collect())
    kind, x = np.array(measured, float).T
    share = frequency[True] / (frequency[True] + frequency[False])
    weight = np.where(kind == 1, share / kind.sum(), (1 - share) / (1 - kind).sum()) * len(x)
    slope, offset = _calibrated(x, kind, weight)
    return CompressionClassifier(model.good, model.bad, slope, offset)
