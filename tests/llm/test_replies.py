"""Which message a quote comes from, against a plain search. All messages are made up."""

import random

import pytest

from clickmart.llm import quoted_chats
from clickmart.llm.quoted_chats import build_conversations, link_replies

SCHEMA = "message_id long, text string"


def plain_links(messages):
    def level(text, n):
        rows = [(len(line) - len(line.lstrip("> ")), line.lstrip("> ")) for line in text.split("\n")]
        return [body.replace(" ", "").lower() for marks, body in rows if marks == 2 * n and body]

    links = {}
    for at, text in messages:
        quote, below = level(text, 1), level(text, 2)
        found = []
        for writer, other in messages:
            if writer < at and quote:
                own = level(other, 0)
                size = sum(len(line) for line in quote if line in own)
                if size:
                    deep = bool(below) and level(other, 1) == below
                    found.append((own == quote, size, deep, writer))
        if found:
            links[at] = max(found)[-1]
    return links


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_links_equal_a_plain_search(spark, monkeypatch, common):
    """Threads that overlap in time, with few different lines, so that most quotes have several possible writers."""
    monkeypatch.setattr(quoted_chats, "COMMON", common)
    rng = random.Random(3)
    lines = ["yes", "no", "thank you all", "see you on monday", "which room", "call me back"]
    messages = []
    for at in range(150):
        text = rng.sample(lines, rng.randint(1, 3)) + ([f"number {at}"] if rng.random() < 0.3 else [])
        if messages and rng.random() < 0.8:
            before = rng.choice(messages[-20:])[1].split("\n")
            kept = [line for line in before if not line.startswith("> >") and rng.random() < 0.8]
            text += [f"> {line}" for line in kept]
        messages.append((at, "\n".join(text)))
    links = link_replies(spark.createDataFrame(messages, SCHEMA)).collect()
    assert {r.message_id: r.reply_to for r in links} == plain_links(messages)


def test_a_common_line_does_not_hide_the_writer_of_the_whole_quote(spark):
    messages = [(1, "good morning everyone\nkind regards from all of us")]
    messages += [(n, "good morning everyone" if n % 2 else "kind regards from all of us") for n in range(2, 500)]
    messages.append((500, "Hi.\n> good morning everyone\n> kind regards from all of us\n> never said"))
    assert {r.message_id: r.reply_to for r in link_replies(spark.createDataFrame(messages, SCHEMA)).collect()} == {500: 1}


def test_the_second_level_tells_threads_apart(spark):
    messages = [(1, "Tea?"), (2, "Coffee?"), (3, "Yes\n> Tea?"), (4, "Yes\n> Coffee?"), (5, "Good.\n> Yes\n> > Tea?"), (6, "Fine.\n> Yes")]
    rows = build_conversations(spark.createDataFrame(messages, SCHEMA)).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to) for r in rows} == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (2, 2), 5: (1, 3), 6: (2, 4)}


def test_empty_tables_long_texts_and_clashing_columns(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [(1, long_text, "a", 7), (2, "> " + long_text.replace("\n", "\n> "), "b", 7), (3, None, "c", 7), (4, "", "d", None)]
    messages = spark.createDataFrame(rows, SCHEMA + ", writer string, code int")
    assert {r.message_id: r.reply_to for r in build_conversations(messages).collect()} == {1: None, 2: 1, 3: None, 4: None}
    assert build_conversations(messages.limit(0)).count() == 0
