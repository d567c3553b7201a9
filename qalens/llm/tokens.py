"""Token ids of texts with a public byte-level tokenizer."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache, partial

import tiktoken

#: Ranks of the vocabulary in byte_bpe_50k.json; they give the same ids, several times faster.
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
#: Marks the end of a text; its id follows those of the vocabulary, as in byte_bpe_50k.json.
END_OF_TEXT = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """One tokenizer per process. ``encode_ordinary`` takes the mark of a text's end for ordinary text."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table,
                             special_tokens={END_OF_TEXT: max(table.values()) + 1})


#: White space, by Unicode, in runs that are too long for the pattern.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def encoded(encoding: tiktoken.Encoding, text: str, special: bool = False) -> list[int]:
    """The ids of a text of any content; with ``special``, the mark of a text's end is one token.

    The pattern looks ahead of white space and fails on runs of about a million characters.
    These are encoded as the one piece that they are; only their last character belongs to what follows.
    """
    encode = partial(encoding.encode, allowed_special="all") if special else encoding.encode_ordinary
    if len(text) < 100_000:
        return encode(text)
    out, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        last = run.end() == len(text) or special and text.startswith(END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1
        out += encode(text[at:run.start()]) + encoding._encode_single_piece(text[run.start():end])
        at = end
    return out + encode(text[at:])
