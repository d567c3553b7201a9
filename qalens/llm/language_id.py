"""Languages of texts by a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions, gives every position a
probability for each language, and a text the mean over all of its positions. It
is trained with numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.fingerprints import slices, text_of

UNKNOWN = "und"
WINDOW = 64
HIDDEN = 8
STEPS = 400
BATCH = 256
#: Texts of each language, about, and characters of each that the network is trained on.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1000
_LANES = 2048


class Network(NamedTuple):
    """Weights for both directions: inputs (2, 3H, 256), recurrent (2, 3H, H), new state's bias (2, H); outputs (L, 2H) and (L)."""

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    outputs: np.ndarray
    offsets: np.ndarray


def _step(data: np.ndarray, state: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of a gated unit for many windows: new state, gates, candidate and what the reset gate scales."""
    size = len(state)
    drive, back = np.take(inputs, data, axis=1), recurrent @ state
    gates = np.tanh((drive[:2 * size] + back[:2 * size]) * np.float32(0.5))
    gates *= np.float32(0.5)
    gates += np.float32(0.5)
    scaled = back[2 * size:] + bias[:, None]
    new = np.tanh(drive[2 * size:] + gates[size:] * scaled)
    return new + gates[:size] * (state - new), gates, new, scaled


def _states(net: Network, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States of both directions at every position; with ``keep`` also what training needs."""
    size, steps = net.recurrent.shape[2], len(data)
    states, kept = np.empty((steps, 2 * size, data.shape[1]), np.float32), [[], []]
    for way, order in enumerate((range(steps), range(steps - 1, -1, -1))):
        state = np.zeros((size, data.shape[1]), np.float32)
        for t in order:
            before = state
            state, *rest = _step(data[t], state, net.inputs[way], net.recurrent[way], net.bias[way])
            states[t, way * size:(way + 1) * size] = state
            if keep:
                kept[way].append((t, before, *rest))
    return states, kept


def probabilities(net: Network, states: np.ndarray) -> np.ndarray:
    """Probability of each language at every position."""
    scores = net.outputs @ states + net.offsets[:, None]
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _gradients(net: Network, data: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    states, kept = _states(net, data, keep=True)
    size = net.recurrent.shape[2]
    wrong = probabilities(net, states)
    wrong[:, target, np.arange(len(target))] -= 1
    wrong /= wrong.shape[0] * wrong.shape[2]
    out = [np.zeros_like(x) for x in net[1:4]]
    out += [np.einsum("tlb,thb->lh", wrong, states), wrong.sum((0, 2))]
    towards = net.outputs.T @ wrong
    for way in range(2):
        later = np.zeros((size, data.shape[1]), np.float32)
        for t, before, gates, new, scaled in reversed(kept[way]):
            later = later + towards[t, way * size:(way + 1) * size]
            update, reset = gates[:size], gates[size:]
            inner = later * (1 - update) * (1 - new * new)
            pull = np.concatenate([later * (before - new) * update * (1 - update), inner * scaled * reset * (1 - reset), inner])
            back = np.concatenate([pull[:2 * size], inner * reset])
            for gate in range(3 * size):
                out[0][way, gate] += np.bincount(data[t], pull[gate], 256)
            out[1][way] += back @ before.T
            out[2][way] += back[2 * size:].sum(1)
            later = later * update + net.recurrent[way].T @ back
    return out


def trained(texts: list[str], languages: list[str], steps: int = STEPS, hidden: int = HIDDEN) -> Network:
    """A network trained on windows of the texts; every language is drawn equally often."""
    draw, kinds = np.random.default_rng(11), sorted(set(languages))
    pools = [np.concatenate([windows(np.frombuffer(t.encode(), np.uint8)) for t, k in zip(texts, languages) if k == kind and t], 1)
             for kind in kinds]
    normal = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
    net = Network(kinds, normal(2, 3 * hidden, 256), normal(2, 3 * hidden, hidden), np.zeros((2, hidden), np.float32),
                  normal(len(kinds), 2 * hidden), np.zeros(len(kinds), np.float32))
    mean, spread = [np.zeros_like(x) for x in net[1:]], [np.zeros_like(x) for x in net[1:]]
    for step in range(1, steps + 1):
        target = draw.integers(0, len(kinds), BATCH)
        data = np.stack([pools[k][:, draw.integers(pools[k].shape[1])] for k in target], 1)
        rate = 0.03 * (1 - step / (steps + 1))
        for weights, m, s, slope in zip(net[1:], mean, spread, _gradients(net, data, target)):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            weights -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net


def windows(data: np.ndarray) -> np.ndarray:
    """Bytes in columns of WINDOW, the last one filled up with spaces."""
    return np.append(data, np.full(-len(data) % WINDOW, 0x20, np.uint8)).reshape(-1, WINDOW).T


def _judged(net: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "document"):
            texts = [np.frombuffer(x.as_buffer(), np.uint8) if x.is_valid else np.zeros(0, np.uint8) for x in text_of(batch)]
            sizes = np.array([len(x) for x in texts])
            counts = -(-sizes // WINDOW)
            data = np.concatenate([np.zeros((WINDOW, 0), np.uint8), *map(windows, texts)], 1)
            owner = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            real = np.minimum(sizes[owner] - place * WINDOW, WINDOW)
            sums, labelled = np.zeros((len(net.languages), len(owner))), np.zeros((len(net.languages), len(owner)), np.int64)
            for at in range(0, len(owner), _LANES):
                part = slice(at, at + _LANES)
                found = probabilities(net, _states(net, data[:, part])[0])
                inside = np.arange(WINDOW)[:, None, None] < real[part]
                sums[:, part] = (found * inside).sum(0)
                labelled[:, part] = ((found == found.max(1, keepdims=True)) & inside).sum(0)
            total = lambda x: np.stack([np.bincount(owner, row, len(texts)) for row in x])
            mean = total(sums) / np.maximum(sizes, 1)
            best = mean.argmax(0)
            yield pa.RecordBatch.from_arrays(
                [batch["document"], pa.array([net.languages[i] for i in best]), pa.array(np.clip(mean[best, np.arange(len(texts))], 0, 1)),
                 pa.array(list(total(labelled).T.astype(np.int64)), pa.list_(pa.int64()))],
                ["document", "language", "score", "positions"])
    return run


def fitted(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> Network:
    """Train a network on a bounded sample of ``text`` and ``lang``: a piece from anywhere in about ``texts`` texts of each language.

    Copies of a text count once. Without any labelled text the network knows no language.
    """
    rows = labelled.where("lang is not null and text is not null and text <> ''").withColumn("digest", F.xxhash64("text"))
    counts = {r.lang: r.n for r in rows.select("lang", "digest").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return Network([], *[np.zeros(0, np.float32)] * 5)
    chance, share = F.pmod("digest", F.lit(1 << 20)), F.lit(None)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, (1 << 20) * texts / n).otherwise(share)
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    sample = rows.where(chance < share).select("lang", "digest", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).dropDuplicates(
        ["lang", "digest"]).select("text", "lang").toArrow()
    order = sorted(zip(sample["text"].to_pylist(), sample["lang"].to_pylist()))
    return trained([t for t, _ in order], [k for _, k in order])


def identified(documents: DataFrame, network: Network) -> DataFrame:
    """Each document's language.

    Returns a row per input row: ``document`` (a struct of all its columns),
    ``language``, ``score`` (its mean probability) and ``positions`` (bytes labelled
    with each of ``network.languages``). A text that is null or has no letter is
    ``und`` with score 0. If the network knows no language, that of other texts is null.
    """
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"))
    kind = rows.schema["document"].dataType.simpleString()
    known = F.coalesce(F.col("document.text").cast("string").rlike(r"\p{L}"), F.lit(False))
    if not network.languages:
        return rows.select("document", F.when(~known, UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                           F.array().cast("array<bigint>").alias("positions"))
    return rows.mapInArrow(_judged(network), f"document {kind}, language string, score double, positions array<long>").select(
        "document", F.when(known, F.col("language")).otherwise(UNKNOWN).alias("language"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"), "positions")


def _fold(folds: int = 4) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def held_out_languages(documents: DataFrame, fold: int = 2) -> DataFrame:
    """Languages by a network that never saw the documents of one fold of four."""
    held = F.coalesce(_fold() == fold, F.lit(False))
    network = fitted(documents.where(_fold() != fold).select("text", "lang"))
    return identified(documents.select("doc_id", "text"), network).select("document.doc_id", "language", "score").select(
        "doc_id", held.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def run_held_out_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the whole ``documents`` table."""
    return held_out_languages(spark.read.parquet(f"{root}/documents.parquet"))
