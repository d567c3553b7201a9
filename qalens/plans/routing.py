"""Who is likely to answer a question, learned from who answered earlier ones.

The model is a table of rankings: for every tag, and for all questions together, the
users with the most answers. A user's score for a question is their share of all
answers plus their shares of the answers under each of its tags. A tag with few answers
says little, so ``caution`` answers by others are added to each tag. Which caution is
right differs between sites: it is the one that finds most answerers in the last year
before the cut-off.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.columns import split_tags, utc_instant
from qalens.operators.dedup import current_questions, distinct_by_id
from qalens.sources.storage import job_dir
from qalens.sources.tables import scan_table

CUTOFF = date(2021, 1, 1)
CAUTIONS = (10.0, 100.0, 1e3, 1e4, 1e9)
#: Users in the ranking of a tag.
RANKED = 100
#: Stands for all questions among the tags.
ANY = ""


def _tags_and_any():
    return F.array_union(F.array(F.lit(ANY)), F.coalesce(split_tags("tags"), F.array().cast("array<string>")))


def _asked(questions: DataFrame) -> DataFrame:
    return current_questions(questions.select("id", "last_activity_date", "creation_date", "owner_user_id", "tags"))


def answerer_rankings(questions: DataFrame, answers: DataFrame, cutoff: date) -> DataFrame:
    """Per tag the ``RANKED`` users with the most answers before ``cutoff``.

    Each row has the user's ``answers`` under the tag, those of all users
    (``tag_answers``) and the user's ``share`` of all answers to any question.
    """
    before = F.col("creation_date") < utc_instant(cutoff)
    given = distinct_by_id(answers.where(before).select("id", "parent_id", F.col("owner_user_id").alias("user_id"))).where(
        "user_id is not null")
    tags = _asked(questions.where(before)).select(F.col("id").alias("parent_id"), "tags")
    counts = given.join(tags, "parent_id", "left").select("user_id", F.explode(_tags_and_any()).alias("tag")).groupBy(
        "tag", "user_id").agg(F.count(F.lit(1)).alias("answers"))
    sizes = counts.groupBy("tag").agg(F.sum("answers").alias("tag_answers"))
    sized = counts.join(sizes, "tag")
    shares = sized.where(F.col("tag") == ANY).select("user_id", (F.col("answers") / F.col("tag_answers")).alias("share"))
    order = Window.partitionBy("tag").orderBy(F.desc("answers"), F.desc("share"), "user_id")
    return sized.join(shares, "user_id").withColumn("_place", F.row_number().over(order)).where(
        F.col("_place") <= RANKED).drop("_place")


def suggested(rankings: DataFrame, asked: DataFrame, cautions: Sequence[float], k: int = 10) -> DataFrame:
    """The ``k`` likeliest answerers of each asked question, by each caution.

    Questions with the same tags share one list, from which only the asker is taken
    out. So the work follows the number of different tag strings.
    """
    asked = asked.select(F.col("id").alias("question_id"), "owner_user_id", F.coalesce("tags", F.lit(ANY)).alias("tags"))
    # A few tags name hundreds of users by each caution. Without a fixed number of parts, Spark would
    # go by the small size of the tags and gather the scores of all in one task.
    parts = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tag_sets = asked.select("tags").repartition(parts, "tags").distinct().select("tags", F.explode(_tags_and_any()).alias("tag"))
    under_tag = F.when(F.col("tag") == ANY, 0.0).otherwise(F.col("answers") / (F.col("tag_answers") + F.col("caution")))
    scores = tag_sets.join(rankings, "tag").repartition(parts, "tags").withColumn("caution", F.explode(F.lit(list(cautions)))).groupBy(
        "tags", "caution", "user_id").agg((F.max("share") + F.sum(under_tag)).alias("score"))
    order = Window.partitionBy("tags", "caution").orderBy(F.desc("score"), "user_id")
    lists = scores.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).groupBy("tags", "caution").agg(
        F.sort_array(F.collect_list(F.struct("place", "user_id")))["user_id"].alias("users"))
    others = F.filter("users", lambda user: ~user.eqNullSafe(F.col("owner_user_id")))
    return asked.join(lists, "tags").select("question_id", "caution", F.posexplode(F.slice(others, 1, k)).alias("at", "user_id")).select(
        "question_id", "caution", (F.col("at") + 1).cast("long").alias("rank"), "user_id")


def hits(suggestions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per caution the number of questions with one of their answerers among those suggested."""
    given = answers.select(F.col("parent_id").alias("question_id"), F.col("owner_user_id").alias("user_id"))
    return suggestions.join(given, ["question_id", "user_id"], "left_semi").groupBy("caution").agg(
        F.count_distinct("question_id").alias("hits"))


def suggest_answerers(questions: DataFrame, answers: DataFrame, model_path: str, cutoff: date = CUTOFF, k: int = 10) -> DataFrame:
    """Name for each question from ``cutoff`` on the ``k`` users most likely to answer it.

    Only questions and answers created before are learned from. The fitted rankings,
    with the caution chosen, are stored at ``model_path``.
    """
    spark, tuned = questions.sparkSession, date(cutoff.year - 1, cutoff.month, 1)
    last_year = (F.col("creation_date") >= utc_instant(tuned)) & (F.col("creation_date") < utc_instant(cutoff))
    trial = suggested(answerer_rankings(questions, answers, tuned), _asked(questions.where(last_year)), CAUTIONS, k)
    best = hits(trial, answers.where(last_year)).orderBy(F.desc("hits"), F.desc("caution")).first()
    answerer_rankings(questions, answers, cutoff).withColumn(
        "caution", F.lit(best["caution"] if best else CAUTIONS[-1])).write.parquet(model_path)
    model = spark.read.parquet(model_path)
    chosen = model.select("caution").first()
    later = _asked(questions.where(F.col("creation_date") >= utc_instant(cutoff)))
    return suggested(model.drop("caution"), later, [chosen["caution"] if chosen else CAUTIONS[-1]], k).drop("caution")


def run_suggest_answerers(spark: SparkSession, root: str) -> DataFrame:
    return suggest_answerers(scan_table(spark, "questions", root), scan_table(spark, "answers", root),
                             job_dir(spark, "answerers") + "/rankings")
