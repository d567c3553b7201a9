"""Deleted lines against a direct search for every repeated run."""

from __future__ import annotations

import random

from qalens.llm.line_duplicates import without_repeated_lines


def _expected(texts, least):
    """Every run of lines with enough words that stands at an earlier place goes."""
    seen, out = {}, []
    split = [[(i, line.lower(), len(line.split())) for i, line in enumerate((t or "").split("\n")) if line.split()] for t in texts]
    for doc, lines in enumerate(split):
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                if sum(x[2] for x in run) >= least:
                    seen.setdefault(tuple(x[1] for x in run), (doc, start))
    for doc, lines in enumerate(split):
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                if sum(x[2] for x in run) >= least and seen[tuple(x[1] for x in run)] < (doc, start):
                    gone.update(x[0] for x in run)
        whole = texts[doc]
        out.append((whole if whole is None else "\n".join(x for i, x in enumerate(whole.split("\n")) if i not in gone), len(gone)))
    return out


def test_later_copies_of_runs_go(spark):
    draw = random.Random(8)
    lines = [" ".join(draw.choices("abcdefgh", k=draw.choice([1, 2, 3, 8, 15]))) for _ in range(60)]
    texts = [None, "", "\n\n", " \n", "one line"]
    for _ in range(120):
        text = draw.choices([*lines, "", " "], k=draw.randint(1, 12))
        if draw.random() < 0.6 and texts[-1]:
            old = draw.choice(texts[4:]).split("\n")
            at = draw.randrange(len(old))
            text[draw.randint(0, len(text)):0] = old[at:at + draw.randint(1, 8)]
        texts.append("\n".join(text))
    texts += [texts[-1], texts[-1].upper(), "\n".join(["x"] * 60)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, doc string, digest int")
    for least in (1, 10, 25):
        rows = without_repeated_lines(frame.repartition(3), least).collect()
        got = {r.document.doc_id: (r.text, r.lines_removed) for r in rows}
        assert [got[i] for i in range(len(texts))] == _expected(texts, least)


def test_repeated_rows_and_empty_table(spark):
    text = "word " * 60
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.document.doc_id or 0, r.lines_removed, r.words_left) for r in got) == [
        (0, 0, False), (0, 0, True), (1, 1, False), (1, 1, False), (2, 1, False)]
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
