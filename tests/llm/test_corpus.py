"""Corpus operators on small tables: odd rows, hand-worked values and brute-force versions. All texts are made up."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from clickmart.llm.components import group_links
from clickmart.llm.compression_classifier import fit_classifier
from clickmart.llm.embedding_index import group_near_vectors
from clickmart.llm.license_scan import RULES, find_licenses
from clickmart.llm.line_dedup import drop_repeated_lines
from clickmart.llm.near_duplicates import group_near_duplicates
from clickmart.llm.quality_rules import apply_rules
from clickmart.llm.quoted_chats import build_conversations
from clickmart.llm.sentence_pieces import Vocabulary, checked_piece_ids, encode_texts, piece_text
from clickmart.llm.shard_table import assign_shards, claim_slots, write_shards
from clickmart.llm.source_mix import join_plan, plan_mix, times_taken

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, kept string"


def table(spark, texts, sources=None):
    """Documents with two extra columns whose names clash with results."""
    rows = [(i, text, None, (sources or {}).get(i), "x", "y") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, repeated rows and one very long text."""
    long_text = " ".join(f"word{i % 997}" for i in range(60_000))
    return table(spark, [(1, None), (2, ""), (3, " \n\t "), (None, "a b c d e"), (5, "same text here now"), (5, "same text here now"), (6, long_text)])


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def words_of(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{k}" for k in rng.integers(0, 5000, n)]


def test_quality_measures_equal_a_plain_count(spark, odd, empty):
    texts = [(i, " ".join(np.random.default_rng(i).choice(["the", "of", "cat#", "dog", "\n"], 5 + 13 * i))) for i in range(12)]
    rows = apply_rules(table(spark, texts).unionByName(odd)).collect()
    for row in rows:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        places = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(places))
        assert row.base_failed == (len(words) < 50 or 100 * len(places) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert apply_rules(empty).count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(spark, odd, empty):
    texts = ["a  b\n c ", "   x", "日本  日  本\U0001f600", "def f(x):\n        return x", "Zwölf Boxkämpfer", "x" * 300, " " * 40, "a\x00b\r\n"]
    docs = table(spark, list(enumerate(texts, 10))).unionByName(odd)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    checked = checked_piece_ids(F.col("text"), MODEL)
    rows = encode_texts(docs, MODEL).withColumn("again", piece_text(F.col("token_ids"), MODEL)).withColumn("checked", checked).collect()
    for row in rows:
        assert row.checked.token_ids == row.token_ids and row.checked.restored
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
        assert row.again == row.text and row.n_tokens == len(row.token_ids or [])
    assert encode_texts(empty, MODEL).count() == 0


def test_unigram_pieces_have_the_best_sum_of_scores():
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    model.pieces.add(piece="<unk>", score=0, type=2)
    scores = {"▁": -2.5, "a": -3.0, "b": -3.1, "ab": -4.0, "▁a": -4.2, "ba": -5.5, "aba": -7.5, "▁ab": -7.1}
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    vocabulary = Vocabulary(model.SerializeToString())
    names = ["<unk>", *scores]

    def best(word):
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(word)), k) for k in range(len(word)))
        ways = [[word[a:b] for a, b in itertools.pairwise((0, *cut, len(word)))] for cut in cuts]
        return max(sum(scores[p] for p in way) for way in ways if all(p in scores for p in way))

    words = ["▁" + "".join(x) for n in range(1, 6) for x in itertools.product("ab", repeat=n)]
    for word, ids in vocabulary.encode_words(words).items():
        pieces = [names[i] for i in np.frombuffer(ids, np.int32)]
        assert "".join(pieces) == word and sum(map(scores.get, pieces)) == pytest.approx(best(word))


def test_near_duplicates_equal_all_pairs(spark, odd, empty):
    base, texts = words_of(1, 120), []
    for i in range(40):  # copies of one text with up to 16 words changed, so that some pairs are linked only through others
        rng = np.random.default_rng(i)
        changed = list(base)
        for place in rng.choice(120, i % 17, replace=False):
            changed[place] = f"new{i}-{place}"
        texts.append((100 + i, " ".join(changed)))
    texts += [(200, " ".join(words_of(2, 80))), (201, " ".join(words_of(2, 80)).upper()), (202, "one two"), (203, "One  two")]
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {row.doc_id: row for row in group_near_duplicates(table(spark, texts)).collect()}
    assert {i: row.component_id for i, row in found.items()} == group
    assert {i: row.n_shingles for i, row in found.items()} == {i: len(s) for i, s in sets.items()}

    rows = group_near_duplicates(odd).collect()
    assert len(rows) == 7 and all(row.kept for row in rows)
    assert {row.n_shingles for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert group_near_duplicates(empty).count() == 0


def test_links_are_followed_to_the_smallest_id(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 90), (90, 60), (60, 55), (7, 7), (90, 50)]
    found = {row.id: row.root for row in group_links(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 55: 50, 60: 50, 90: 50}


def test_repeated_passages_stay_where_they_occur_first(spark, odd, empty):
    texts = [(1, "a\nb\nc\nown"), (2, "new\na\n b\n\nc \nend"), (3, "a\nb"), (4, "a\nb\nc"), (5, "b\nc\nown\nlast")]
    rows = {row.doc_id: (row.text, row.n_lines_removed) for row in drop_repeated_lines(table(spark, texts)).collect()}
    assert rows == {1: ("a\nb\nc\nown", 0), 2: ("new\nend", 4), 3: ("a\nb", 0), 4: ("", 3), 5: ("last", 3)}
    kept = drop_repeated_lines(odd)
    assert sorted(map(str, (r.text for r in kept.collect()))) == sorted(map(str, (r.text for r in odd.collect())))
    assert drop_repeated_lines(empty).count() == 0


def test_repeated_passages_are_found_inside_lines(spark):
    shared = words_of(70, 51)
    texts = [(1, " ".join(words_of(71, 30) + shared + words_of(72, 30)))]
    for i in range(2, 30):  # the passage starts at another place of another line each time
        own = words_of(100 + i, 40 + i)
        texts.append((i, " ".join(own[:i]) + " " + " ".join(shared[:20]) + "\n" + " ".join(shared[20:] + own[i:]) + "\nlast"))
    texts.append((30, " ".join(words_of(73, 30) + shared[:30] + words_of(74, 30))))
    rows = {row.doc_id: row for row in drop_repeated_lines(table(spark, texts)).collect()}
    assert all(rows[i].text == text and rows[i].n_words_removed == 0 for i, text in texts if i in (1, 30))
    for i in range(2, 30):
        own, left = words_of(100 + i, 40 + i), rows[i].text.split()
        assert rows[i].n_words_removed >= 35 and len(left) == len(own) + 52 - rows[i].n_words_removed
        assert left[:i] == own[:i] and left[-1 - len(own[i:]) :] == [*own[i:], "last"]
        assert rows[i].text.count("\n") == 2 and rows[i].n_lines_removed == 0


def test_lines_that_stay_are_unchanged(spark):
    """Indented lines, of which every run of three that was seen before goes."""
    rng = np.random.default_rng(8)
    texts = [(i, "\n".join(" " * rng.integers(0, 9) + f"do {n} {n % 3}" for n in rng.integers(0, 4, 12))) for i in range(80)]
    seen, expected = set(), {}
    for i, text in texts:
        lines = text.split("\n")
        runs = [tuple(line.strip() for line in lines[at : at + 3]) for at in range(len(lines) - 2)]
        again = [run in seen or run in runs[:at] for at, run in enumerate(runs)]
        expected[i] = [line for n, line in enumerate(lines) if not any(again[max(0, n - 2) : n + 1])]
        seen.update(runs)
    got = {row.doc_id: row.text.split("\n") if row.text else [] for row in drop_repeated_lines(table(spark, texts)).collect()}
    assert got == expected and any(0 < len(lines) < 12 for lines in got.values())
    loop = "for x in y:\n    a()\n    b()\n"
    rows = drop_repeated_lines(table(spark, [(1, loop), (2, f"\n\n  z = 1\n\n{loop}\n  print(y)\n"), (3, f"{loop}print(z)")])).collect()
    assert {row.doc_id: row.text for row in rows} == {1: loop, 2: "\n\n  z = 1\n\n  print(y)\n", 3: "print(z)"}


def test_licenses_need_their_sentences_in_order(spark, odd, empty):
    texts = [(i, "Intro without an end\n" + "\n".join(" ".join(rule[1:]).split(" and "))) for i, rule in enumerate(RULES) if " and " not in " ".join(rule[1:])]
    mit = next(rule for rule in RULES if len(rule) == 3 and rule[0] == "MIT")
    texts += [(100, "Hello. " + " Other words. ".join(mit[1:]).replace("included", "\nincluded")), (101, f"{mit[2]} {mit[1]}")]
    found = {(row.doc_id, row.license) for row in find_licenses(table(spark, texts)).collect()}
    assert found == {(i, RULES[i][0]) for i, _ in texts if i < 100} | {(100, "MIT")}
    assert find_licenses(odd).count() == 0 and find_licenses(empty).count() == 0


def test_mix_meets_targets_and_caps(spark):
    sizes = [(i, source, 10 + i % 7) for source, n in (("a", 300), ("b", 3000), ("é", 2), (None, 600)) for i in range(n)]
    sizes = spark.createDataFrame([(k, s, n) for k, (_, s, n) in enumerate(sizes)], "doc_id long, source string, size long")
    plan = {row.source: row for row in plan_mix(sizes).collect()}
    total = sum(row.source_size for row in plan.values())
    assert sum(row.target for row in plan.values()) == pytest.approx(total)
    assert plan["é"].target == 3 * plan["é"].source_size and plan["a"].target == 3 * plan["a"].source_size
    assert plan["b"].target / plan[None].target == pytest.approx(2)
    taken = join_plan(sizes, plan_mix(sizes)).withColumn("times", times_taken(F.col("doc_id")))
    for row in taken.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("times")).alias("words"), F.max("times").alias("most")).collect():
        assert abs(row.words - row.target) <= 17 and row.most <= 3
    assert plan_mix(sizes.limit(0)).count() == 0


def test_conversations_follow_their_quotes(spark):
    messages = [
        (1, "Shall we meet?\nOn Monday?"),
        (2, "Yes, at noon.\n> Shall we meet?\n> On Monday?"),
        (3, "Shall we meet?\nOn Monday?"),  # the same words again: later replies belong here
        (4, "No.\n> shall we  meet\n> On Monday?"),
        (5, "Fine.\n> Yes, at noon.\n> > Shall we meet?\n> > On Monday?"),
        (6, "> never said"),
        (7, None),
        (None, "lost"),
    ]
    rows = build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.turn, r.reply_to, r.text) for r in rows} == {
        (1, 1, 0, None, "Shall we meet?\nOn Monday?"),
        (2, 1, 1, 1, "Yes, at noon."),
        (3, 3, 0, None, "Shall we meet?\nOn Monday?"),
        (4, 3, 1, 3, "No."),
        (5, 1, 2, 2, "Fine."),
        (6, 6, 0, None, ""),
        (7, 7, 0, None, None),
    }


def test_replies_go_to_the_writer_of_most_quoted_lines(spark):
    """Made-up messages that share a long line."""
    common = "Please find the minutes of our weekly meeting below"
    messages = [
        (1, f"{common}\nRoom four\nBring tea"),
        (2, common),
        (3, f"Thanks.\n> {common}\n> Room four\n> Bring tea"),
        (4, f"Which floor?\n> {common}\n> Room four"),
        (5, f"{common}\nRoom nine"),
        (6, f"Noted.\n> {common}\n> Bring tea\n> never said"),
        (7, f"Seen.\n> {common}"),
    ]
    rows = build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in rows} == {1: None, 2: None, 3: 1, 4: 1, 5: None, 6: 1, 7: 2}


def test_shards_are_even_and_stable(spark, odd, workdir):
    names = [f"s{i}" for i in range(10)]
    slots = Counter(claim_slots(names))
    assert max(slots.values()) - min(slots.values()) <= 1
    before, after = claim_slots(names), claim_slots(names[:-1])
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.1 * len(before)
    assigned = assign_shards(odd, names)
    assert assigned.count() == odd.count()
    write_shards(assigned.drop("kept"), f"{workdir}/shards")
    assert spark.read.parquet(f"{workdir}/shards").count() == odd.count()


def test_shard_tables_need_a_prime_size(spark, empty):
    with pytest.raises(ValueError, match="prime"):
        claim_slots(["a", "b", "c"], 12)
    assert claim_slots(["a"], 2) == [0, 0] and assign_shards(empty, ["a", "b"]).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    x = np.repeat(base, 5, axis=0) + 0.2 * rng.standard_normal((300, 16))
    x[7] = x[8] = x[9]
    rows = [(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(x)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [None] * 16, 1), (403, [float("nan")] * 16, 1), (404, x[0].tolist(), None), (None, x[0].tolist(), 1), (405, [], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    found = {r.vec_id: r for r in group_near_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(300) % 3 == 0
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    got = sum(found[i].n_links for i in range(300))
    assert 0.98 * linked.sum() <= got <= linked.sum() and linked.sum() > 100
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _, _ in odd)
    assert group_near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_classifier_tells_held_out_texts_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = fit_classifier(docs, labels.where("doc_id % 3 != 0"))
    scored = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("good", model.score(F.col("text")).alias("score"))
    assert scored.select(F.avg(((F.col("score") >= 0.5) == F.col("good")).cast("double"))).first()[0] > 0.95


def test_classifier_without_examples_gives_one_score(spark, odd):
    none = spark.createDataFrame([], "doc_id long, good boolean")
    assert {row[0] for row in odd.select(fit_classifier(odd, none).score(F.col("text"))).collect()} == {0.5}


def test_classifier_learns_from_the_end_of_long_texts(spark):
    """Made-up texts that differ only after 12,000 characters."""
    start = "the same words open every text of this table. " * 260
    ends = {True: "a calm river crosses the old town at noon. ", False: "WIN CASH!!! click >>> here <<< $$$ now $$$ "}
    rows = [(i, start + ends[i % 2 == 0] * 200, i % 2 == 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = fit_classifier(docs, docs.select("doc_id", "good"))
    assert model.difference(ends[True] * 20) > model.difference(ends[False] * 20)
