"""Languages of documents that the network never saw."""

from __future__ import annotations

import os

import numpy as np
from qalens.llm import language_id
from qalens.llm.language_id import Network, _gradients, held_out_languages, identified, probabilities, trained, _states


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = held_out_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_slopes_match_differences():
    draw = np.random.default_rng(1)
    net = Network(["a", "b"], *(draw.normal(size=s) * 0.5 for s in ((2, 9, 256), (2, 9, 3), (2, 3), (2, 6), (2,))))
    data, target = draw.integers(0, 4, (5, 7)).astype(np.uint8), draw.integers(0, 2, 7)

    def loss():
        return -np.log(probabilities(net, _states(net, data)[0])[:, target, np.arange(7)]).mean()

    for weights, slope in zip(net[1:], _gradients(net, data, target)):
        at = tuple(int(x) for x in np.unravel_index(np.abs(slope).argmax(), slope.shape))
        old = weights[at]
        weights[at] = old + 1e-2
        high = loss()
        weights[at] = old - 1e-2
        low = loss()
        weights[at] = old
        assert abs((high - low) / 2e-2 - slope[at]) < 0.02 * abs(slope[at]) + 1e-4


def test_odd_texts(spark):
    net = trained(["aaa bbb " * 50, "ccc ddd " * 50], ["x", "y"], steps=60)
    texts = [None, "", "123 --", "a", "aab bba " * 100_000, "ccd " * 50]
    frame = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    rows = identified(frame, net).orderBy("document.doc_id").collect()
    assert [r.language for r in rows] == ["und", "und", "und", "x", "x", "y"]
    assert sum(rows[4].positions) == len(texts[4]) and rows[4].document.language == "z"
    assert identified(frame.limit(0), net).count() == 0


def test_copies_of_a_text_count_once(spark, monkeypatch):
    monkeypatch.setattr(language_id, "trained", lambda texts, languages: list(zip(languages, texts)))
    rows = [("x", f"text {i % 3}") for i in range(3000)] + [("y", f"other {i}") for i in range(2000)] + [("z", "text 1")]
    sample = language_id.fitted(spark.createDataFrame(rows, "lang string, text string"), texts=100)
    assert [r for r in sample if r[0] != "y"] == [("x", "text 0"), ("x", "text 1"), ("z", "text 1"), ("x", "text 2")]
    assert 60 < len(sample) - 4 < 140
