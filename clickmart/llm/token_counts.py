"""How many tokens texts have, without encoding most of their words.

Before any text is read, every string of the vocabulary is encoded alone; those
that give one token are known. In a text, a known word counts as one token,
and only the rest goes through the tokenizer's merges.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

KNOWN_WORDS = 500_000  # words whose counts a task remembers at most, in some 70 MB
LONG_WORD = 50  # bytes; longer ones are not remembered
SYMBOLS = string.punctuation.replace("'", "")  # a run of them is one piece; an apostrophe can begin another


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in seen]
    return {byte: chr(0x100 + n) for n, byte in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


def _tokenizer(spec: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_tokens(spec: str) -> frozenset[str]:
    """The texts of a byte-level vocabulary's strings that are one token when they are encoded alone."""
    tokenizer, as_text = _tokenizer(spec), ByteLevel()
    end = tokenizer.model.end_of_word_suffix or ""
    words = sorted({as_text.decode([word.removesuffix(end)]) for word in tokenizer.get_vocab(with_added_tokens=False)} - {""})
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return frozenset(word for word, tokens in zip(words, encoded, strict=True) if len(tokens.ids) == 1)


class WordCounts(dict):
    """Tokens of each word (bytes between white space), worked out when a word is first asked for.

    The tokenizers this is for drop white space and case, and cut words into
    runs of letters, of symbols and single digits, so the counts of the words
    of a text add up to the count of the text.
    """

    def __init__(self, spec: str, known: frozenset[str]):
        self.tokenizer, self.known = _tokenizer(spec), known
        self.merge = self.tokenizer.model.tokenize
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> int:
        count = self.count_word(word.decode())
        if len(word) <= LONG_WORD:
            self[word] = count
        return count

    def count_word(self, word: str) -> int:
        if word in self.known:
            return 1
        lower = word.lower()
        letters = lower.rstrip(SYMBOLS)
        if letters.isalpha() and max(letters) < "\u0300":  # beyond, letters can change when texts are normalised
            return self.count_piece(letters) + (letters != lower and self.count_piece(lower[len(letters) :]))
        if any(token in word for token in self.added):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        plain = self.tokenizer.normalizer.normalize_str(word)
        return sum(self.count_piece(plain[a:b]) for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def count_piece(self, piece: str) -> int:
        if piece in self.known:
            return 1
        return len(self.merge(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)))

    def count(self, text: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        return sum(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def _word_counts(spec: str, known: frozenset[str]) -> WordCounts:
    """One table per Python worker, with the words it knows from earlier tasks."""
    return WordCounts(spec, known)


def n_tokens(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of a text (long), without begin and end tokens; 0 for null and empty texts.

    ``tokenizer_path`` names a ``tokenizers`` file that the driver can read,
    of a tokenizer as ``WordCounts`` describes. Special tokens written in a text
    count as one token each, and texts are never cut.
    """
    spec = Path(tokenizer_path).read_text(encoding="utf-8")
    known = single_tokens(spec)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_counts(spec, known)
        for texts in batches:
            yield pa.array([words.count(text.as_buffer().to_pybytes()) if text.is_valid else 0 for text in texts], pa.int64())

    return counted(text)
