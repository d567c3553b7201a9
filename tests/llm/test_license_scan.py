"""Licence phrases against a direct search."""

from __future__ import annotations

import re

from qalens.llm.license_scan import NOTICES, PHRASES, license_labels


def _expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_match_a_direct_search(spark):
    texts = [None, "", "cc", "CC-BY", "by cc by cc by", "All rights, reserved. all rights\nreserved", "all all rights reserved rights reserved",
             "general public general public license", "GNU General Public License, version 3", "all rights are reserved", "éall rights reserved",
             "word " * 100_000 + "cc by " + "word " * 40_000 + "cc by", "cc by " * 70_000]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, "other text", "x")], "doc_id long, text string, label string")
    rows = license_labels(frame.repartition(3)).collect()
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows)
    assert got == sorted([(i, *_expected(t)) for i, t in enumerate(texts)] + [(4, *_expected("other text"))])
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in rows)


def test_reworded_notices_are_found(spark):
    notice = next(text for label, text in NOTICES if label == "bsd").split()
    texts = [" ".join(notice), " ".join([*notice[:7], "code", *notice[7:]]), " ".join(notice[:5]), " ".join(notice[::-1])]
    rows = license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["bsd", "bsd", "", ""] and rows[0].score == 1
    assert license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0
