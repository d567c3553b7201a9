"""Keys and references that a source never declared, found from the values alone."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.plans.quality import TABLES, read_all
from qalens.sources.storage import job_dir

#: Posts are questions and answers, whose ids come from one sequence.
JOINT_PARENTS = {"posts": ("questions", "answers")}
SAMPLE_ROWS = 20_000


# ---------------------------------------------------------------- references


def undeclared_references(tables: dict[str, DataFrame], joint: dict[str, tuple[str, ...]] = JOINT_PARENTS, percent: int = 90) -> DataFrame:
    """Which ids each ``..._id`` column refers to: those that hold at least ``percent`` % of its distinct values.

    Every value is reduced to the set of columns that hold it, one bit for each, in a
    single shuffle. There are few such sets, and all shares follow from how many values
    have each. ``rank`` 1 is the parent of whose ids the column uses the largest share.
    """
    children = [f"{t}.{f.name}" for t, df in tables.items() for f in df.schema.fields
                if f.name.endswith("_id") and f.dataType.simpleString() == "bigint"]
    parents = [*tables, *joint]
    bits = {name: 1 << i for i, name in enumerate([*children, *parents])}
    held = []
    for table, df in tables.items():
        own = bits[table] + sum(bits[name] for name, members in joint.items() if table in members)
        places = {"id": own} | {c.split(".")[1]: bits[c] for c in children if c.startswith(f"{table}.")}
        held.append(df.select(F.explode(F.array(*[
            F.struct(F.col(c).alias("value"), F.lit(b).cast("long").alias("bits")) for c, b in places.items()])).alias("v")).select("v.*"))
    holders = reduce(DataFrame.unionByName, held).where("value is not null").groupBy("value").agg(
        F.bit_or("bits").alias("bits")).groupBy("bits").agg(F.count(F.lit(1)).alias("n"))

    def names(of: list[str]) -> Column:
        return F.filter(F.array(*[F.when(F.col("bits").bitwiseAND(F.lit(bits[c]).cast("long")) != 0, F.lit(c)) for c in of]), lambda c: c.isNotNull())

    holders = holders.select("n", names(children).alias("children"), names(parents).alias("parents"))
    total = lambda of, name, n: holders.select(F.explode(of).alias(name), "n").groupBy(name).agg(F.sum("n").alias(n))
    both = holders.select("n", "parents", F.explode("children").alias("child")).select("n", "child", F.explode("parents").alias("parent")).groupBy(
        "child", "parent").agg(F.sum("n").alias("found_values"))
    found = both.join(total("children", "child", "child_values"), "child").join(total("parents", "parent", "_ids"), "parent").where(
        100 * F.col("found_values") >= percent * F.col("child_values")).withColumn("used_share", F.col("found_values") / F.col("_ids"))
    likeliest = Window.partitionBy("child").orderBy(F.col("used_share").desc(), "parent")
    return found.select("child", "parent", "child_values", "found_values", "used_share", F.row_number().over(likeliest).cast("long").alias("rank"))


# ---------------------------------------------------------------- keys


def _digests(df: DataFrame) -> DataFrame:
    """The different rows of a table, each column as a digest; null is a value like others."""
    return df.select(*[F.xxhash64(F.col(c).isNull(), F.col(c)).alias(c) for c in df.columns]).distinct()


def _repeated(rows: pd.DataFrame, columns: tuple[str, ...]) -> bool:
    return bool(rows.duplicated(list(columns)).any())


def smallest_keys(df: DataFrame, path: str, sample_rows: int = SAMPLE_ROWS) -> tuple[list[tuple[str, ...]], int]:
    """The smallest sets of columns in which no two different rows agree, and the number of different rows.

    Sets are tried by size. Two rows of a bounded sample that agree rule a set out, as do
    fewer combinations of values than rows; only the sets left are checked on all rows,
    together in one pass. ``path`` takes the rows' digests.
    """
    _digests(df).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    values = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.approx_count_distinct(c).alias(c) for c in rows.columns]).first().asDict()
    count = values.pop("_rows")
    # The commonest way for rows to agree is to be versions of one thing, so the sample takes whole groups of the most telling column.
    telling = max(values, key=values.get)
    sample = rows.where(F.pmod(F.xxhash64(telling), F.lit(max(1, count // sample_rows))) == 0).limit(sample_rows).toPandas()
    for size in range(1, len(rows.columns) + 1):
        open_sets = []
        for columns in combinations(sorted(rows.columns), size):
            most = reduce(lambda a, c: a * 2 * max(values[c], 1), columns, 1)
            if most >= count and not _repeated(sample, columns):
                open_sets.append(columns)
        if open_sets:
            marks = F.array(*[F.struct(F.lit(i).alias("set"), F.xxhash64(*s).alias("a"), F.xxhash64(F.lit(1), *s).alias("b"))
                              for i, s in enumerate(open_sets)])
            repeated = {r[0] for r in rows.select(F.explode(marks).alias("m")).select("m.*").groupBy("set", "a", "b").agg(
                F.count(F.lit(1)).alias("n")).where("n > 1").select("set").distinct().collect()}  # a row for each set at most
            keys = [s for i, s in enumerate(open_sets) if i not in repeated]
            if keys:
                return keys, count
    return [], count


def smallest_keys_of(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """One row for each table and smallest identifying set of columns."""
    out = []
    for table, df in tables.items():
        keys, count = smallest_keys(df, f"{folder}/{table}")
        out += [(table, ",".join(key), len(key), count) for key in keys]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        out, "table_name string, key_columns string, key_size long, distinct_rows long")


def run_undeclared_references(spark: SparkSession, root: str) -> DataFrame:
    return undeclared_references(read_all(spark, root, TABLES))


def run_smallest_keys(spark: SparkSession, root: str) -> DataFrame:
    return smallest_keys_of(read_all(spark, root, TABLES), job_dir(spark, "key_search"))
