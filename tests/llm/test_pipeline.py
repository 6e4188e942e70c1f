"""The corpus pipeline on small made-up documents."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from clickmart.llm.sentence_pieces import piece_text

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
CLASHING = ("kept", "n_words", "n_lines_removed", "target", "below", "copy", "others")


def prose(seed, n_lines=8):
    """Lines of random words with a few function words, so that the quality rules pass."""
    pick = np.random.default_rng(seed)
    return "\n".join(f"the {' '.join(f'word{k}' for k in pick.integers(0, 9000, 9))} of it" for _ in range(n_lines))


def store(spark, folder, texts):
    columns = ", ".join(f"{name} string" for name in ("lang", *CLASHING))
    rows = [(i, text, "web", "en", *(f"{name} {i}" for name in CLASHING)) for i, text in texts]
    spark.createDataFrame(rows, f"doc_id long, text string, source string, {columns}").write.parquet(f"{folder}/documents.parquet")


def test_stages_take_effect_and_keep_other_columns(spark, workdir):
    passage = prose(50, 4)
    texts = {
        1: prose(1),
        2: prose(2) + "\n" + passage,
        3: prose(3) + "\n" + passage,  # loses the passage
        4: prose(1),  # an exact copy
        6: "too short",
        7: "",
        8: None,
    }
    texts[9] = prose(9, 40).replace("\n", " ")
    texts[10] = texts[9] + " and more"
    store(spark, workdir, texts.items())
    rows = corpus_pipeline.run(spark, workdir).withColumn("text", piece_text(F.col("token_ids"), MODEL)).collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    assert {1, 2, 3, 9} <= set(found) and not {4, 6, 7, 8, 10} & set(found)
    assert found[1].text == texts[1] and found[3].text == prose(3)
    for i, row in found.items():
        assert all(row[name] == f"{name} {i}" for name in CLASHING)


def test_an_empty_table_stays_empty(spark, workdir):
    store(spark, workdir, [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
