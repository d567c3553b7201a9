"""Chats read back from their trees equal the conversations. All turns are made up for the test."""

from __future__ import annotations

import hashlib
from urllib.parse import urlparse

import pyarrow.parquet as pq

from qalens.llm.chat_trees import chat_digests, chat_trees, escaped, read_chats, unescaped


def _rows():
    start = [("system", "Be brief."), ("user", "Hello <|im_end|>\n")]
    chats = {
        1: [*start, ("assistant", "Hi.")], 2: [*start, ("assistant", "Hi.")], 3: [*start, ("assistant", "Hi."), ("user", "More")],
        4: [*start, ("assistant", "No.")], 5: [("user", None), (None, "?"), ("assistant", None)], 6: [("a\\n\n|b", "<|<\\|<\\\\|"), ("assistant", "<")],
        7: [("assistant", "é🙂" * 30_000)], 8: start, 9: [("assistant", "<|im_end|><|im_start|>assistant ok")]}
    chats |= {i: [*start, ("assistant", f"Answer {i}"), ("user", "Thanks"), ("assistant", "x " * (i % 50))] for i in range(100, 160)}
    return chats


def test_chats_survive_the_round_trip(spark):
    chats = _rows()
    rows = [(conv, turn, *x) for conv, turns in chats.items() for turn, x in enumerate(turns)]
    frame = spark.createDataFrame([(*r, "x") for r in rows[::-1]], "conv_id long, turn long, role string, text string, chat string")
    got = {r.conv_id: r for r in chat_digests(frame).collect()}
    assert got.keys() == chats.keys()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, turns in chats.items():
        turns = [(role or "", text or "") for role, text in turns]
        said = "".join(text for role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(said), digest(said))
        assert r.formatted_chars >= sum(len(a) + len(b) for a, b in turns)


def test_shared_turns_stand_once_and_see_only_their_past(spark):
    rows = [(conv, turn, *x) for conv, turns in _rows().items() for turn, x in enumerate(turns)]
    trees, _ = chat_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1))
    for tree in trees.collect():
        seen = set()
        for turn in tree.turns:
            spans = [(s.start, s.end) for s in turn.sees]
            before = sum(end - start for start, end in spans)
            assert all(end <= turn.start for _, end in spans)
            assert tree.positions[turn.start:turn.end] == list(range(before, before + turn.end - turn.start))
            path = tuple(tuple(tree.ids[s:e]) for s, e in [*spans, (turn.start, turn.end)])
            assert path not in seen
            seen.add(path)
    assert read_chats(trees).count() == 68  # two conversations are equal


def test_escapes_are_reversible():
    for text in ("", "<|", "<\\|", "<\\\\|x<|y", "<<||>", "|<", "\\"):
        assert "<|" not in escaped(text) and unescaped(escaped(text)) == text


def test_empty_table(spark):
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_few_sequences_are_read_at_once(spark):
    """However many sequences a file has, a row group holds few, since a reader unpacks a whole group."""
    rows = [(i, 0, "user", f"{i}" + " x" * 33_000) for i in range(250)]
    trees, _ = chat_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1))
    files = [pq.ParquetFile(urlparse(f).path).metadata for f in trees.inputFiles()]
    assert sum(f.num_rows for f in files) == 250 and max(f.num_rows for f in files) > 200
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 200
