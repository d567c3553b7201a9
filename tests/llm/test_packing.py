"""Packed sequences hold every token once, and few of them are needed."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from qalens.llm.packing import fillings, packed, places


def test_sequences_hold_every_token_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "a", "<|endoftext|>", "\n\n  tabs\t and spaces ", "Éèß 漢字 🙂 " * 50, "word " * 1023, "word " * 1022, "x1" * 9000]
    texts += ["one <|endoftext|>  two\n <|endoftext|><|endoftext|>\n", "cut <|endoftext|> " * 700]
    texts += [" " * 2_000_000 + "end", "a" + "\n " * 600_000 + "<|endoftext|>" + "\t" * 1_100_000]
    texts += [f"text {i} " * (i * 7 % 400) for i in range(150)] + ["same words"] * 30
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string")
    rows = packed(frame.repartition(3)).collect()
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, ids in enumerate(expected):
        own = [pieces[doc][i] for i in range(len(pieces[doc]))]
        assert [x for r in own for x in r.ids] == ids
        assert [r.start for r in own] == list(np.cumsum([0, *[r.length for r in own[:-1]]]))
        assert all(r.length == 1024 for r in own[1:])
    for spans in sequences.values():
        spans.sort()
        assert [offset for offset, _ in spans] == list(np.cumsum([0, *[n for _, n in spans[:-1]]])) and sum(spans[-1]) <= 1024
    assert len(sequences) <= 1.03 * sum(map(len, expected)) / 1024 + 1


def test_plans_are_complete_and_near_the_least(spark):
    draw = np.random.default_rng(2)
    for top, size in ((1024, 20_000), (300, 5_000), (1024, 10)):
        counts = np.bincount(draw.integers(1, top + 1, size), minlength=1025)
        plan = fillings(counts)
        held = np.zeros(1025, int)
        for filling, times in plan.items():
            assert sum(filling) <= 1024
            np.add.at(held, list(filling), times)
        assert (held == counts).all()
        least = -(-int(counts @ np.arange(1025)) // 1024)
        assert sum(plan.values()) <= max(least + 2, 1.005 * least)
        assert len(places(plan)) <= counts.sum()


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
