"""Removal of passages that repeat, by windows of lines and of words.

Every run of three lines is hashed, and so are runs of words that start
wherever the words themselves decide, so that the same passage gives the same
runs wherever it stands. What occurs more than once in the corpus stays where
it occurs first and goes elsewhere. Only hashes and places are shuffled to
find the repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.config import shared_root
from clickmart.llm.columns import NOT_SPACE, SPACE, let, scratch_prefix, stored, words

BLANKS = " \t\r\x0b\x0c"  # white space inside a line
START_WORDS = 16  # of so many words in a row, the one with the smallest hash starts a run


def _place(code: Column, first: Column, by_line: bool) -> Column:
    """Where a run starts: twice the number of its first line or word, and one more for lines."""
    return F.struct(code.alias("code"), (2 * first + int(by_line)).cast("int").alias("at"))


def _line_windows(text: Column, size: int) -> Column:
    """A place for each run of ``size`` lines that hold text, in numbers of such lines."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)))

    def windows(rows: Column) -> Column:
        code = lambda i: F.xxhash64(*(F.get(rows, i + k) for k in range(size)))
        starts = F.sequence(F.lit(0), F.size(rows) - size)
        return F.when(F.size(rows) >= size, F.transform(starts, lambda i: _place(code(i), i, True)))

    return let(F.filter(lines, lambda line: line != ""), windows)


def _lowest(values: Column, width: int) -> Column:
    """For each place, the smallest of ``width`` values from there on; ``width`` is a power of four and each pass reaches four times as far."""
    if width == 1:
        return values
    step = width // 4
    return let(_lowest(values, step), lambda low: F.transform(low, lambda x, i: F.least(x, *(F.get(low, i + step * k) for k in (1, 2, 3)))))


def _word_windows(text: Column, size: int) -> Column:
    """A place for some runs of words, in numbers of words: one at least inside any ``size`` words in a row.

    Whether a run is taken depends on these words alone, so equal passages of
    ``size`` words have an equal run.
    """

    def windows(row: Column) -> Column:
        # the upper half of the hash, then the word's number: the smallest also tells where it is
        ranked = F.transform(row, lambda word, i: F.xxhash64(word).bitwiseAND(F.lit(-(1 << 32))).bitwiseOR(i.cast("long")))
        lowest = F.array_distinct(F.slice(_lowest(ranked, START_WORDS), F.lit(1), F.size(row) - size + 1))
        starts = F.transform(lowest, lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
        run = F.transform(starts, lambda i: _place(F.xxhash64(F.slice(row, i + 1, size - START_WORDS + 1)), i, False))
        return F.when(F.size(row) >= size, run)

    return let(words(text), windows)


def _remaining(text: Column, covered: Column, n_lines: int, n_words: int) -> Column:
    """A text without the runs that start at ``covered``; where a line end goes between words that stay, one line end is left."""
    empty_lines = F.regexp_extract(text, f"^{SPACE}*\n", 0)
    # a word with its indentation, and with what follows it up to the last line end or the next word
    tokens = F.regexp_extract_all(text, F.lit(f"[{BLANKS}]*{NOT_SPACE}+(?:{SPACE}*\n|[{BLANKS}]*)"), F.lit(0))

    def cut(row: Column) -> Column:
        closes = F.transform(row, lambda token, i: F.when(F.contains(token, F.lit("\n")) | (i == F.size(row) - 1), i))
        return let(F.array_compact(closes), lambda ends: joined(row, ends))

    def joined(row: Column, ends: Column) -> Column:
        def numbers(x: Column) -> Column:
            n = F.shiftright(x, 1)
            whole_lines = F.sequence(F.coalesce(F.get(ends, n - 1) + 1, F.lit(0)), F.get(ends, n + n_lines - 1))
            return F.when(x % 2 == 1, whole_lines).otherwise(F.sequence(n, n + n_words - 1))

        gone = F.flatten(F.transform(covered, numbers))
        return let(F.array_except(F.sequence(F.lit(0), F.size(row) - 1), gone), lambda kept: pieces(row, kept))

    def pieces(row: Column, kept: Column) -> Column:
        def piece(at: Column, n: Column) -> Column:
            token, following = F.get(row, at), F.get(kept, n + 1)
            gap = F.slice(row, at + 2, F.greatest(following - at - 1, F.lit(0)))
            broken = ~F.contains(token, F.lit("\n")) & F.exists(gap, lambda x: F.contains(x, F.lit("\n")))
            bare = F.regexp_replace(token, f"{SPACE}+$", "")
            ended = following.isNull() & (at < F.size(row) - 1)
            return F.when(broken, F.concat(bare, F.lit("\n"))).when(ended, bare).otherwise(token)

        start = F.when(F.get(kept, F.lit(0)) == 0, empty_lines).otherwise("")
        return F.concat(start, F.array_join(F.transform(kept, piece), ""))

    return let(tokens, cut)


def _n_lines(text: Column) -> Column:
    return F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3, window_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of passages of ``window_lines`` lines or ``window_words`` words, or more.

    The first occurrence is the one with the smallest ``doc_id`` and, within
    a text, the earliest. Lines are compared without blanks at their ends,
    and words whatever white space lies between them, so a passage is found
    wherever in a line it starts; within one text, only whole lines count as
    repeats. Lines that stay keep their indentation. Of a passage that is not
    made of whole lines, up to 15 words at either end can stay. Everything that is removed
    has an equal before it that stays.

    Columns ``n_lines_removed`` and ``n_words_removed`` (long) are added,
    replacing those of that name; a line of which some words stay is not
    removed. A text that repeats throughout becomes empty; null texts stay
    null, and texts shorter than both windows stay as they are. Rows with the
    same ``doc_id`` (null included) and the same text count as one document:
    they all keep or lose the same words.
    """
    shared_root(docs.sparkSession)
    p = scratch_prefix(docs)
    windows = (_line_windows(F.col("text"), window_lines), _word_windows(F.col("text"), window_words))
    places = (
        docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), *(w.alias(f"w{n}") for n, w in enumerate(windows)))
        .select("id", "version", F.explode(F.concat(*(F.coalesce(f"w{n}", F.array()) for n in range(2)))).alias("w"))
        .select("id", "version", "w.*")
        .checkpoint()
    )
    repeated = stored(
        places.groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "version", "at")).alias("kept"))
        .where("n > 1")
        .select("code", "kept")
    )
    from_other = ~F.struct("id", "version").eqNullSafe(F.struct("kept.id", "kept.version"))
    covered = stored(
        places.join(repeated, "code")
        .where(from_other | ((F.col("at") % 2 == 1) & (F.col("at") != F.col("kept.at"))))
        .groupBy("id", "version")
        .agg(F.collect_set("at").alias("covered"))
        .select(F.col("id").alias(p + "id"), F.col("version").alias(p + "version"), F.col("covered").alias(p + "covered"))
    )
    same = F.col("doc_id").eqNullSafe(F.col(p + "id")) & (F.xxhash64("text") == F.col(p + "version"))
    left = _remaining(F.col("text"), F.col(p + "covered"), window_lines, window_words - START_WORDS + 1)
    removed = {
        f"n_{unit}_removed": F.when(F.col(p + "left").isNull(), 0).otherwise(size(F.col("text")) - size(F.col(p + "left"))).cast("long")
        for unit, size in (("lines", _n_lines), ("words", lambda text: F.size(words(text))))
    }
    return (
        docs.join(covered, same, "left")
        .withColumn(p + "left", F.when(F.col(p + "covered").isNotNull(), left))
        .withColumns(removed)
        .withColumn("text", F.coalesce(p + "left", "text"))
        .drop(p + "id", p + "version", p + "covered", p + "left")
    )
