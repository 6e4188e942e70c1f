"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text, so a rule set is
one pass over the documents without a shuffle or a user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.columns import NOT_SPACE, let, scratch_prefix, words

# Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "a an and are as at be by for from he in is it not of on or that the this to was which with "
    "als auf aus bei das dem den der des die ein eine für im in ist mit nicht sich und von werden wird zu zum zur "
    "au aux avec ce dans de des du elle en est et il la le les par pas pour que qui se sur un une "
    "al como con del el en es esta las lo los no o para por que se su sus un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``least <= measure <= most``."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("mean_word_chars", least=2.0, most=15.0),
    Rule("symbols_per_word", most=0.10),
    Rule("stop_word_share", least=0.06),
    Rule("duplicate_line_share", most=0.50),
)


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Each window gets one number: its hash, with the lowest bits replaced by
    its place. Sorted, windows with equal words are neighbours; neighbours
    with the same hash are compared word by word.
    """
    bits = F.ceil(F.log2(F.size(tokens).cast("double")))
    mask = F.pow(F.lit(2.0), bits).cast("long") - 1

    def key(start: Column, low: Column) -> Column:
        code = F.xxhash64(F.get(tokens, start), F.get(tokens, start + 1), F.get(tokens, start + 2))
        return code.bitwiseAND(-1 - low).bitwiseOR(start)

    def places(ranked: Column, i: Column, low: Column) -> Column:
        """The words of window ``i`` and of the one before it, if they are equal."""
        one, two = (F.get(ranked, k).bitwiseAND(low).cast("int") for k in (i, i - 1))
        same = F.lit(True)
        for k in range(3):
            same = same & (F.get(tokens, one + k) == F.get(tokens, two + k))
        return F.when(same, F.array(one, one + 1, one + 2, two, two + 1, two + 2)).otherwise(F.array().cast("array<int>"))

    def covered(ranked: Column, low: Column) -> Column:
        seconds = F.filter(
            F.sequence(F.lit(1), F.size(tokens) - 3),
            lambda i: F.get(ranked, i).bitwiseXOR(F.get(ranked, i - 1)) <= low,
        )
        return F.size(F.array_distinct(F.flatten(F.transform(seconds, lambda i: places(ranked, i, low)))))

    starts = F.sequence(F.lit(0), F.size(tokens) - 3)
    count = let(
        mask, lambda low: let(F.sort_array(F.transform(starts, lambda i: key(i, low))), lambda ranked: covered(ranked, low))
    )
    return F.when(F.size(tokens) < 4, 0).otherwise(count)


def _word_counts(tokens: Column) -> Column:
    return F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        _repeated_words(tokens).cast("long").alias("n_repeat_words"),
        F.size(F.filter(tokens, lambda word: word.isin(STOP_WORDS))).alias("n_stop_words"),
    )


def _line_counts(lines: Column) -> Column:
    return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """``docs`` with the measures of each text and its verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated three-word windows.
    ``kept``: false for those, else whether every rule holds.

    Null and empty texts have no words and are not kept. Repeated rows are
    judged one by one, an empty table stays empty, and a column of ``docs``
    named like a measure is replaced by it.
    """
    p = scratch_prefix(docs)
    text, by_word, by_line = F.coalesce(F.col("text"), F.lit("")), F.col(p + "words"), F.col(p + "lines")
    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    passed = F.lit(True)
    for rule in rules:
        passed = passed & F.col(rule.measure).between(rule.least, rule.most)
    return (
        docs.withColumns({p + "words": let(words(text), _word_counts), p + "lines": let(lines_with_words, _line_counts)})
        .withColumns(
            {
                "n_words": by_word["n_words"],
                "word_chars": by_word["word_chars"],
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
                "n_dup_lines": by_line["n_dup_lines"].cast("long"),
                "n_repeat_words": by_word["n_repeat_words"],
            }
        )
        .withColumns(
            {
                "mean_word_chars": F.col("word_chars") / per_word,
                "symbols_per_word": F.col("n_symbols") / per_word,
                "stop_word_share": by_word["n_stop_words"] / per_word,
                "duplicate_line_share": F.col("n_dup_lines") / F.greatest(by_line["n_lines"], F.lit(1)),
                "base_failed": (F.col("n_words") < min_words)
                | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & passed)
        .drop(p + "words", p + "lines")
    )
