"""SentencePiece encoding and decoding, shared between words with equal beginnings.

A text is cut into words that carry a mark for the blank before them. The
distinct words are sorted, so that words with the same beginning follow each
other as in a depth-first walk of their trie, and each word goes on from the
forward table of the prefix it shares with the one before it.

The forward table holds, for each prefix, the piece that ends its best
segmentation. For a unigram vocabulary that is the one with the highest sum of
scores. For a merge vocabulary (BPE) the sum doesn't decide: there, a piece
can end a prefix only if merging leaves it and the piece before it apart, and
exactly one piece does.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a blank
KNOWN_WORDS = 200_000  # words whose ids a task remembers at most
KNOWN_PAIRS = 250_000  # with the other caches some 120 MB a task


class Vocabulary:
    """Pieces of a model file, with the encoding of words and the decoding of ids."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        kind = proto.ModelProto.SentencePiece
        self.merges = spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        self.scores = {p.piece: p.score for p in spec.pieces if p.piece in self.ids}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kind.UNKNOWN)
        self.unknown_score = min(self.scores.values(), default=0.0) - 10.0
        self.beginnings = {piece[:i] for piece in self.ids for i in range(len(piece) + 1)} | {""}
        self.texts = [p.piece.replace(MARK, " ").encode() for p in spec.pieces]
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.apart: dict[tuple[str, str], bool] = {}
        self.steps: dict[tuple[str, str], tuple[str, list[tuple[int, str, bytes]]]] = {}
        self.made_of: dict[str, tuple[str, str]] = {}
        self.known: dict[str, bytes] = {}

    def halves(self, piece: str) -> tuple[str, str]:
        """The two pieces whose merge makes ``piece``."""
        if piece not in self.made_of:
            parts = list(piece)
            while len(parts) > 2:  # merge neighbours, best score first and then leftmost
                joined = ((self.scores.get(a + b, -math.inf), -i) for i, (a, b) in enumerate(itertools.pairwise(parts)))
                i = -max(joined)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.made_of[piece] = parts[0], parts[1]
        return self.made_of[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Their merges are undone, the last first. If at some point the inner
        ends make a piece that scores better than the merge undone before,
        that one would have come first and joined them.
        """
        inner, outer = left, right
        undone, from_left = -math.inf, True
        apart = True
        while left:
            joined = self.scores.get(inner + outer)
            if joined is not None and (joined > undone or joined == undone and not from_left):
                apart = False
                break
            if len(inner) == len(outer) == 1:
                break
            from_left = len(outer) == 1 or len(inner) > 1 and self.scores[inner] < self.scores[outer]
            if from_left:
                undone, inner = self.scores[inner], self.halves(inner)[1]
            else:
                undone, outer = self.scores[outer], self.halves(outer)[0]
        if len(self.apart) > KNOWN_PAIRS:
            self.apart.clear()
        self.apart[left, right] = apart
        return apart

    def _follow(self, tail: str, character: str) -> tuple[str, list[tuple[int, str, bytes]]]:
        """From ``tail``, the end of a prefix that may go on as a piece: the next tail, and the pieces that end there."""
        after = tail + character
        while after not in self.beginnings:
            after = after[1:]
        ends = [after[i:] for i in range(len(after)) if after[i:] in self.ids]
        if character not in self.ids:  # no piece has it, so it stands alone
            ends.append(character)
        if len(self.steps) > KNOWN_PAIRS:
            self.steps.clear()
        step = self.steps[tail, character] = after, [(len(piece), piece, self._code(piece)) for piece in ends]
        return step

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word as 32-bit numbers."""
        steps, apart = self.steps, self.apart
        found, before = {}, ""
        # for each prefix of the word: its tail, its last piece, its score and its ids
        tails, last, total, codes = [""], [""], [0.0], [b""]
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            for table in (tails, last, total, codes):
                del table[shared + 1 :]
            tail = tails[shared]
            for character in word[shared:]:
                tail, ends = steps.get((tail, character)) or self._follow(tail, character)
                if self.merges:
                    for length, piece, code in ends:
                        pair = last[-length], piece
                        if apart[pair] if pair in apart else self.stay_apart(*pair):
                            break
                else:
                    score, length, piece, code = max((total[-n] + self.score_of(p), n, p, c) for n, p, c in ends)
                    total.append(score)
                tails.append(tail)
                codes.append(codes[-length] + code)
                last.append(piece)
            found[word] = codes[-1]
            before = word
        return found

    def score_of(self, piece: str) -> float:
        return self.scores.get(piece, self.unknown_score)

    def _code(self, piece: str) -> bytes:
        """The id of a piece; for a character that is none, the ids of its bytes if the vocabulary has them."""
        if piece in self.ids:
            ids = [self.ids[piece]]
        else:
            ids = [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers; words that several texts have are encoded once."""
        by_text = [marked_words(text) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update(self.encode_words(set().union(*by_text).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in by_text]


def join_pieces(pieces: list[bytes], ids: list[int]) -> str:
    """The text of a list of ids, without the blank that encoding puts before the first word."""
    return b"".join(map(pieces.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def marked_words(text: str) -> list[str]:
    """The text as words that begin with a mark for each blank before them; blanks at the end are the last word."""
    words = text.replace(MARK, " ").split(" ")
    if "" not in words:
        return (MARK + f" {MARK}".join(words)).split(" ")
    found, marks = [], ""
    for word in words:
        marks += MARK
        if word:
            found.append(marks + word)
            marks = ""
    return found + [marks] if marks else found


@functools.lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per Python worker, with the words it knows from earlier tasks."""
    return Vocabulary(model)


def _encoded(texts: pa.Array, vocabulary: Vocabulary, texts_at_once: int = 500) -> pa.Array:
    parts: list[bytes] = []
    for start in range(0, len(texts), texts_at_once):
        parts += vocabulary.encode(texts.slice(start, texts_at_once).to_pylist())
    ends = np.cumsum([0, *(len(part) // 4 for part in parts)], dtype=np.int32)
    ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(pa.array(ends), ids, mask=texts.is_null())


def piece_ids(text: Column, model_path: str) -> Column:
    """The ids of a text's pieces (array of int); null for a null text, none for an empty one.

    ``model_path`` names a SentencePiece model file that the driver can read.
    A mark character in a text counts as a blank, as it does in that format.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encoded(texts, _vocabulary(model))

    return encode(text)


def checked_piece_ids(text: Column, model_path: str) -> Column:
    """``token_ids`` as ``piece_ids`` gives them, and whether decoding them restores the text (``restored``).

    One Python worker does both, so that a task holds the vocabulary once.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("token_ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            vocabulary = _vocabulary(model)
            ids = _encoded(texts, vocabulary)
            restored = pc.fill_null(pc.equal(_decoded(ids, vocabulary.texts), texts), True)
            yield pa.StructArray.from_arrays([ids, restored], ["token_ids", "restored"])

    return encode(text)


def _decoded(lists: pa.ListArray, pieces: list[bytes]) -> pa.Array:
    ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    texts = [join_pieces(pieces, ids[a:b].tolist()) for a, b in itertools.pairwise(ends)]
    return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))


def piece_text(ids: Column, model_path: str) -> Column:
    """The text that a list of piece ids stands for; null for null. Tasks get the texts of the pieces only."""
    pieces = Vocabulary(Path(model_path).read_bytes()).texts

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _decoded(lists, pieces)

    return decode(ids)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``n_tokens`` (long), replacing columns of these names.

    Every row is encoded by itself, so repeated rows get equal ids and an
    empty table stays empty. Null texts have null ids and no tokens.
    """
    encoded = docs.withColumn("token_ids", piece_ids(F.col("text"), model_path))
    return encoded.withColumn("n_tokens", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long"))
