"""Chats formatted as prefix trees for training.

Conversations that start with the same turns share them: a sequence holds a tree
of turns, written depth first, in which every shared turn stands once. A token's
position is its place in its own conversation, and each turn lists the intervals
of the turns before it, which are all that it may attend to besides itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.fingerprints import release_memory
from qalens.llm.stored import stored
from qalens.llm.tokens import encoded, tokenizer, tokenizer_ranks

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: A tree that is larger goes on in a new sequence, which repeats the turns before.
SEQUENCE_TOKENS = 1 << 15
#: Rows hold whole conversations or sequences, so few of them may be read at once.
GROUP_BYTES = 1 << 23
LEARNED_ROLE = "assistant"

TREES = ("ids array<int>, positions array<int>, turns array<struct<start:int,end:int,text_start:int,text_end:int,learned:boolean,"
         "sees:array<struct<start:int,end:int>>>>, chats array<struct<chat:string,turn:int>>")
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_TREES = pa.schema([
    ("ids", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
    ("turns", pa.list_(pa.struct([*((n, pa.int32()) for n in ("start", "end", "text_start", "text_end")), ("learned", pa.bool_()),
                                  ("sees", pa.list_(_SPAN))]))),
    ("chats", pa.list_(pa.struct([("chat", pa.string()), ("turn", pa.int32())])))])


def escaped(text: str) -> str:
    """Text in which no control string can be found."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(role: str) -> str:
    """A role that fits on the line of its mark."""
    return re.sub(r"[\\\n|]", lambda m: {"\\": r"\\", "\n": r"\n", "|": r"\p"}[m[0]], role)


def _unrole(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), text)


def _built(ranks: bytes, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoded, tokenizer(ranks))
        path, row = [], None  # the turns from the root to the last one written

        def start() -> dict:
            return {"ids": [], "positions": [], "turns": [], "chats": [], "size": 0}

        def add(role: str, text: str) -> None:
            parts = [encode(OPEN + _role(role) + "\n"), encode(escaped(text)), encode(CLOSE + "\n")]
            begin, before = row["size"], path[-1][2] if path else 0
            size = sum(map(len, parts))
            row["ids"] += parts
            row["positions"].append(np.arange(before, before + size))
            row["turns"].append({"start": begin, "end": begin + size, "text_start": begin + len(parts[0]),
                                 "text_end": begin + size - len(parts[2]), "learned": role == LEARNED_ROLE,
                                 "sees": [{"start": s, "end": e} for _, (s, e), _, _ in path]})
            path.append(((role, text), (begin, begin + size), before + size, len(row["turns"]) - 1))
            row["size"] += size

        def ended() -> pa.RecordBatch:
            whole = lambda parts: np.array([x for part in parts for x in part], np.int32)
            return pa.RecordBatch.from_pylist([{"ids": whole(row["ids"]), "positions": whole(row["positions"]),
                                                "turns": row["turns"], "chats": row["chats"]}], _TREES)

        for batch in batches:
            for chat, turns in zip(batch["chat"], batch["turns"]):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                if row and row["size"] >= limit:
                    yield ended()
                    row = None
                if not row:
                    path, row = [], start()
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                    shared += 1
                del path[shared:]
                for turn in turns[shared:]:
                    add(*turn)
                row["chats"].append({"chat": chat.as_py(), "turn": path[-1][3]})
        if row:
            yield ended()
        row = path = None
        release_memory()
    return run


def chat_trees(conversations: DataFrame, ranks: str | None = None, limit: int = SEQUENCE_TOKENS) -> tuple[DataFrame, DataFrame]:
    """The sequences, and which chat each conversation is.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text is empty, and rows of one turn are ordered by role and text. Equal
    conversations are one chat. The first result has ``ids``, ``positions``,
    ``turns`` (token spans of each turn and its text, whether it is learned, and
    what it sees) and ``chats`` (each with its last turn); the second has
    ``conv_id`` and ``chat``. A conversation must fit into a task's memory.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = conversations.select("conv_id", "turn", empty("role"), empty("text")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    chats = stored(turns.withColumn("chat", F.sha2(F.to_json("turns"), 256)), "chats", GROUP_BYTES)
    # Sorted by the fingerprints of their turns, conversations with the same start lie together.
    ordered = chats.dropDuplicates(["chat"]).select("chat", "turns", F.transform("turns", lambda t: F.xxhash64(
        t["role"], t["text"])).alias("path")).repartitionByRange("path").sortWithinPartitions("path", "chat")
    trees = stored(ordered.select("chat", "turns").mapInArrow(_built(tokenizer_ranks(ranks), limit), TREES), "chat_trees", GROUP_BYTES)
    return trees, chats.select("conv_id", "chat")


def _read(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer(ranks).decode_batch
        form = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + "\n", re.S)
        for batch in batches:
            for row in range(len(batch)):
                ids, turns = batch["ids"][row].values.to_numpy(), batch["turns"][row].as_py()
                texts = decode([ids[t["start"]:t["end"]].tolist() for t in turns], num_threads=1)
                learned = [t for t in turns if t["learned"]]
                answers = dict(zip((t["start"] for t in learned), decode(
                    [ids[t["text_start"]:t["text_end"]].tolist() for t in learned], num_threads=1)))
                text_at = {t["start"]: text for t, text in zip(turns, texts)}
                rows = []
                for chat in batch["chats"][row].as_py():
                    last = turns[chat["turn"]]
                    path = [s["start"] for s in last["sees"]] + [last["start"]]
                    text = "".join(text_at[s] for s in path)
                    rows.append({"chat": chat["chat"], "formatted": text, "learned": [unescaped(answers[s]) for s in path if s in answers],
                                 "turns": [{"role": _unrole(r), "text": unescaped(t)} for r, t in form.findall(text)]})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, _CHATS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _CHATS)
        release_memory()
    return run


_CHATS = pa.schema([("chat", pa.string()), ("formatted", pa.string()), ("learned", pa.list_(pa.string())),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def read_chats(trees: DataFrame, ranks: str | None = None) -> DataFrame:
    """Every chat read back from the tokens that its last turn sees.

    Columns: ``chat``, ``formatted`` (the text with its marks), ``learned`` (the
    texts under the loss mask) and ``turns`` (role and text).
    """
    return trees.mapInArrow(_read(tokenizer_ranks(ranks)),
                            "chat string, formatted string, learned array<string>, turns array<struct<role:string,text:string>>")


def chat_digests(conversations: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per conversation the counts and digests of what its formatted chat gives back."""
    trees, chats = chat_trees(conversations, ranks)
    said = F.array_join("learned", "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digests = stored(read_chats(trees, ranks).select(
        "chat", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(said).cast("long").alias("loss_chars"), F.sha2(said, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars")), "chat_digests")
    return chats.join(digests, "chat").drop("chat")
