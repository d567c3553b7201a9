"""How often each document enters a training mix whose sources have target weights.

Targets are found by water-filling: all words are shared among the sources by
weight, a source whose share is above its most allowed repetitions stops there, and
what it can't take is shared by the others again, until no share is too large.

A source's target is then a number of whole repetitions of all its documents, and a
rest. The rest goes to documents in an order that a seed fixes; the last of them is
cut, so a source meets its target to the word.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.llm.stored import numbered, stored

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
SEED = 12
_SPACE = r"\x20\x09-\x0D"
_GROUP_BITS = 12


def n_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def water_filled(sources: DataFrame, epochs: int = MOST_EPOCHS) -> DataFrame:
    """``sources`` (with ``size`` and ``weight``) with each one's ``target``, ``whole`` repetitions and ``rest`` in words.

    Every round reads two sums; the sources themselves stay in Spark.
    """
    most, weight = F.col("size").cast("decimal(38,0)") * epochs, F.col("weight").cast("decimal(38,0)")
    words, weights = sources.agg(F.sum(F.col("size").cast("decimal(38,0)")), F.sum(weight)).first()
    left, level = words, weights
    while True:
        stopped = weight * F.lit(left or Decimal(0)) > most * F.lit(level or Decimal(1))
        held, others = sources.agg(F.sum(F.when(stopped, most)), F.sum(F.when(~stopped, weight))).first()
        if others is None or (words - (held or 0), others) == (left, level):
            break
        left, level = words - (held or 0), others
    share = weight * F.lit(left or Decimal(0))
    size = F.greatest("size", F.lit(1)).cast("decimal(38,0)")
    return sources.withColumn("target", F.when(stopped, most.cast("double")).otherwise(share.cast("double") / float(level or 1))).withColumn(
        "whole", F.when(stopped, F.when(F.col("size") > 0, epochs).otherwise(0)).otherwise(F.floor(F.col("target") / size.cast("double")))).withColumn(
        "rest", F.least(F.greatest(F.round(F.col("target")).cast("long") - F.col("whole") * F.col("size"), F.lit(0)), "size"))


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """What the plan needs of each document; ``mark`` is its place in the order fixed by the seed."""
    source = F.col("source").cast("string")
    return documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("key"), n_words(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("mark"))


def source_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MOST_EPOCHS) -> DataFrame:
    """For each source its target and where, in the order of ``mark``, its documents stop to be taken once more."""
    group = F.shiftright("mark", 64 - _GROUP_BITS)
    groups = stored(sized.groupBy("key", group.alias("group")).agg(F.sum("size").alias("words")), "mix_groups")
    sources = numbered(groups.groupBy("key").agg(F.sum("words").alias("size")), F.col("key") == "", F.col("key"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("number", F.lit(len(weights))) + 1).cast("int"))
    plan = stored(water_filled(sources.withColumn("weight", weight), epochs), "mix_targets")

    def reached(steps: DataFrame, step: str) -> DataFrame:
        """The step of each source within which its ``rest`` ends, and what is ``left`` of it there."""
        before = F.coalesce(F.sum("words").over(Window.partitionBy("key").orderBy(step).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
        return steps.withColumn("left", F.col("rest") - before).where("left >= 0 and left < words").select("key", step, "left", "words")

    # At most 4096 groups of a source, then the documents of one group.
    last = reached(groups.join(plan.select("key", "rest"), "key"), "group").select("key", "group", F.col("left").alias("rest"))
    inside = sized.withColumn("group", group).join(last, ["key", "group"]).groupBy("key", "rest", "mark").agg(F.sum("size").alias("words"))
    cuts = stored(reached(inside, "mark"), "mix_cuts")
    return stored(plan.join(cuts.select("key", "mark", "left", "words").withColumnsRenamed(
        {"mark": "last_mark", "left": "last_taken", "words": "last_words"}), "key", "left"), "mix_plan")


def mixture(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """How much of each document the mix takes.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Sources take the weights in turn
    in the order of their names, null last, and share as many words as all documents have.
    Returns a row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target`` (its source's, in words), ``whole`` (times the whole text is taken) and
    ``part`` (words taken once more from its start). Null and empty texts have size 0 and
    are never taken. Rows that repeat a ``doc_id`` and text are taken alike.
    """
    sized = stored(_sized(documents, seed), "sized_documents")
    plan = source_plan(sized, weights, epochs).withColumnRenamed("size", "source_size")
    once_more = F.when(F.col("mark") < F.col("last_mark"), F.col("size")).when(
        F.col("mark") == F.col("last_mark"), F.expr("cast(size as decimal(20,0)) * last_taken div last_words")).otherwise(0)
    rows = sized.join(plan.drop("number", "weight", "rest"), "key").withColumn("part", once_more.cast("long"))
    full = (F.col("part") == F.col("size")) & (F.col("size") > 0)
    return rows.select(
        "doc_id", F.expr("case when key <> '' then substring(key, 2) end").alias("source"), "size", "source_size", "target",
        (F.when(F.col("size") > 0, F.col("whole")).otherwise(0) + full.cast("int")).cast("long").alias("whole"),
        F.when(full, 0).otherwise(F.col("part")).alias("part"))


def mixed_texts(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: ``doc_id``, ``repetition`` (from 1) and ``text``, with cut texts last."""
    taken = mixture(documents, weights, epochs, seed).where("whole > 0 or part > 0").select("doc_id", "size", "whole", "part").distinct()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), n_words(F.col("text")).alias("size"))
    words = F.regexp_extract_all("text", F.lit(f"[{_SPACE}]*[^{_SPACE}]+"), F.lit(0))
    return texts.join(taken, texts.doc_id.eqNullSafe(taken.doc_id) & (texts["size"] == taken["size"])).select(
        texts.doc_id, "text", "whole", "part", F.explode(F.sequence(F.lit(1), F.col("whole") + (F.col("part") > 0).cast("int"))).alias("repetition")).select(
        "doc_id", "repetition", F.when(F.col("repetition") <= F.col("whole"), F.col("text")).otherwise(
            F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")).alias("text"))


def taken_words(documents: DataFrame) -> DataFrame:
    """Each document's size, what its source was to give, and the words that the mix takes from it."""
    return mixture(documents).select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))


def run_taken_words(spark: SparkSession, root: str) -> DataFrame:
    """A mix of the whole ``documents`` table."""
    return taken_words(spark.read.parquet(f"{root}/documents.parquet"))
