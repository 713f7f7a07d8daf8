"""Language prediction on texts made up from two invented languages."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import languages

SYLLABLES = {"aa": ["tha", "ing", "wer", "sho", "on"], "bb": ["ñez", "cio", "lla", "qué", "on"]}


def text_in(language, seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[language], k=3)) for _ in range(n))


def made_up(n):
    return [(i, text_in(("aa", "bb")[i % 2], i, 5 + i % 90), ("aa", "bb")[i % 2]) for i in range(n)]


def plain_chances(network, text):
    """One window at a time, one filter at a time."""
    data, total, letters = (text or "").encode(), 0, 1e-300
    for start in range(0, max(1, len(data)), languages.WINDOW):
        own = [b + 32 if 65 <= b <= 90 else b
               for b in data[start:start + languages.WINDOW].ljust(languages.WINDOW, b"\0")]
        classes = [b - 96 if 97 <= b <= 122 else b - 101 if b > 127 else 0 for b in own]
        pooled = [max(sum(table[i][c][f] for i, c in enumerate(classes[at:at + width]))
                      for at in range(languages.WINDOW - width + 1))
                  for width, table in network.filters.items() for f in range(languages.FILTERS)]
        grown = np.exp(np.array(pooled) @ network.weights + network.base)
        weight = sum(c > 0 for c in classes)
        total, letters = total + weight * grown / grown.sum(), letters + weight
    return total / letters


def test_network_matches_plain_version():
    rows = made_up(40)
    network = languages.fit([r[1] for r in rows], [r[2] for r in rows], epochs=1)
    texts = ["Thaing ÑEZ 12", text_in("aa", 1, 80), text_in("bb", 2, 50) + text_in("aa", 3, 50)]
    found = network.predict(texts)
    for text, own in zip(texts, found):
        assert np.allclose(own, plain_chances(network, text), atol=1e-4)


def test_held_out_documents_are_named_right(spark):
    rows = [*made_up(600), (1001, None, "aa"), (1002, "", "aa"), (1003, "12 %% 34", "bb"),
            (None, text_in("aa", 5, 30), None), (7, text_in("bb", 6, 20_000), None),
            (7, text_in("bb", 6, 20_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {"score": F.lit("x"), "share": F.lit(1), "held_out": F.lit(2)})
    found = languages.with_languages(docs, languages.train(docs, per_language=200)).collect()
    assert len(found) == len(rows)
    assert all(0 <= row.score <= 1 for row in found)
    odd = {row.doc_id: row for row in found if row.doc_id in (1001, 1002, 1003)}
    assert {(row.lang_pred, row.score) for row in odd.values()} == {("und", 0.0)}
    truth = {i: lang for i, _, lang in rows[:600]} | {None: "aa", 7: "bb"}
    right = [row.lang_pred == truth[row.doc_id] for row in found if row.doc_id in truth]
    assert np.mean(right) > 0.98


def test_without_labelled_rows_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    network = languages.train(docs)
    assert languages.with_languages(docs, network).first().lang_pred == "und"
    assert languages.with_languages(docs.limit(0), network).count() == 0
