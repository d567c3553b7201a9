"""Models trained on what is known when a question is asked.

Features come only from what the asker supplies and when: the question's
title, body and tags, the creation time and the asker's earlier
questions. Answers, scores, views, comments and edits are never used. Training uses questions created
before a cut-off and scoring the questions created after it, so no later
information leaks into the fit. Everything runs as Spark ML pipelines.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import Bucketizer, HashingTF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.columns import (
    calendar_year,
    day_of_week,
    utc_clock,
    utc_instant,
    whole_minutes,
)
from qalens.operators.dedup import current_questions
from qalens.operators.ordering import position_within
from qalens.sources.storage import job_dir
from qalens.sources.tables import scan_table

CUTOFF = date(2021, 1, 1)
WORDS = r"[\p{L}\p{Nd}]+"
#: Places for hashed words. The tag model holds a number for each place and tag.
WORD_FEATURES = 1 << 13


def _tag_list(tags: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(tags, F.lit(""))), "[|]", -1), "")


def asking_features(questions: DataFrame) -> DataFrame:
    """One row per current question with the features known when it was asked.

    The body is reduced to its size and a code flag before the snapshots are
    collapsed, so no text is shuffled.
    """
    q = current_questions(questions.select(
        "id", "last_activity_date", "creation_date", "owner_user_id", "title", "tags",
        "accepted_answer_id", F.length("body").alias("_chars"),
        F.col("body").contains("<pre><code>").alias("_code")))
    title = F.col("title")
    tags = F.col("tags")
    # Questions the owner asked before: rank in the owner's time order, counted
    # in day buckets so that a very prolific owner is spread over many tasks.
    q = position_within(q, "owner_user_id", "creation_date", None, "_asked_rank")
    prior = F.when(F.col("owner_user_id").isNull(), F.lit(0)).otherwise(F.col("_asked_rank") - 1)
    return q.select(
        F.col("id").alias("question_id"), "creation_date", "accepted_answer_id",
        _tag_list("tags").alias("tag_list"),
        F.coalesce("_chars", F.lit(0)).cast("double").alias("body_chars"),
        F.coalesce("_code", F.lit(False)).cast("double").alias("has_code"),
        F.log1p(F.coalesce(F.length(title), F.lit(0))).alias("title_len"),
        F.floor(F.hour(utc_clock("creation_date")) / 3).cast("double").alias("hour_band"),
        (day_of_week("creation_date") - 1).cast("double").alias("weekday"),
        (calendar_year("creation_date") - 2008).cast("double").alias("year_index"),
        F.log1p(prior.cast("double")).alias("prior_questions"),
        (prior == 0).cast("double").alias("first_question"),
        F.size(F.array_remove(F.split(F.coalesce(tags, F.lit("")), "[|]", -1), "")).cast("double")
        .alias("tag_count"),
    )


# Body length bands (characters) and three-hour bands of the day: the
# effects are not linear, so each band gets its own weight.
BODY_BANDS = [0.0, 300.0, 500.0, 800.0, 1200.0, 2000.0, float("inf")]


def _feature_stages(inputs: list[str]) -> list:
    return [
        HashingTF(inputCol="tag_list", outputCol="tag_vec", numFeatures=1 << 11, binary=True),
        Bucketizer(inputCol="body_chars", outputCol="body_band", splits=BODY_BANDS),
        OneHotEncoder(inputCols=["body_band", "hour_band", "weekday"],
                      outputCols=["body_vec", "hour_vec", "weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=inputs, outputCol="features"),
    ]


# Inputs of each model. Hashed tag indicators (``tag_vec``) overfit the acceptance
# model on small training sets, so the tag enters there as the count of tags. The
# latency model has a penalty that holds back rare tags more than common ones.
ACCEPTANCE_INPUTS = ["body_vec", "body_chars", "hour_vec", "weekday_vec", "first_question",
                     "prior_questions", "tag_count"]
LATENCY_INPUTS = ["hour_vec", "weekday_vec", "body_vec", "tag_count", "tag_vec", "year_index"]


def _split(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    cut = utc_instant(cutoff)
    return df.where(F.col("creation_date") < cut), df.where(F.col("creation_date") >= cut)


def acceptance_model(questions: DataFrame, model_path: str | None = None,
                     cutoff: date = CUTOFF, inputs: list[str] = ACCEPTANCE_INPUTS) -> DataFrame:
    """Probability that a question gets an accepted answer, for held-out questions.

    A logistic regression on body-size bands, time of asking, tag count and
    the asker's earlier questions. Trained on questions before ``cutoff``; every
    question from ``cutoff`` on is scored. The fitted pipeline is saved to
    ``model_path`` when given.
    """
    data = asking_features(questions).withColumn(
        "label", F.col("accepted_answer_id").isNotNull().cast("double"))
    train, test = _split(data, cutoff)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.05,
                            elasticNetParam=0.0)
    model = Pipeline(stages=[*_feature_stages(inputs), lr]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    return scored.select("question_id",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("label").cast("long").alias("label"))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def answer_latency_model(questions: DataFrame, answers: DataFrame,
                         model_path: str | None = None, cutoff: date = CUTOFF,
                         inputs: list[str] = LATENCY_INPUTS) -> DataFrame:
    """Predicted log minutes to the first answer for held-out answered questions."""
    first = answers.groupBy(F.col("parent_id").alias("_p")).agg(F.min("creation_date").alias("_f"))
    data = asking_features(questions)
    data = data.join(first, data["question_id"] == first["_p"], "inner").withColumn(
        "label", F.log1p(F.greatest(whole_minutes("creation_date", "_f"), F.lit(0)).cast("double")))
    train, test = _split(data, cutoff)
    reg = LinearRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.05,
                           elasticNetParam=0.0, standardization=False)
    model = Pipeline(stages=[*_feature_stages(inputs), reg]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(test).select(
        "question_id", F.col("prediction").alias("predicted_log_minutes"),
        F.col("label").alias("actual_log_minutes"))


def tag_suggestions(questions: DataFrame, k: int = 3, cutoff: date = CUTOFF) -> DataFrame:
    """Suggest tags for held-out questions from all words of title and body.

    A naive Bayes model over hashed words, trained on questions before ``cutoff``
    with one row per question and tag. Every held-out question gets the ``k``
    most probable tags, with ``score`` as their probability and whether it
    carries them; one without words gets the most common tags.
    """
    q = current_questions(questions.select("id", "last_activity_date", "creation_date", "title", "body", "tags"))
    f = q.select(
        F.col("id").alias("question_id"), "creation_date",
        F.regexp_extract_all(F.lower(F.concat_ws(" ", "title", "body")), F.lit(WORDS), 0).alias("words"),
        F.array_distinct(_tag_list("tags")).alias("tags"))
    train, test = _split(f, cutoff)
    tagged = train.select("words", F.explode("tags").alias("tag"))
    tags = StringIndexer(inputCol="tag", outputCol="label").fit(tagged)
    if not tags.labels:
        return questions.sparkSession.createDataFrame(
            [], "question_id long, rank int, tag string, score double, correct boolean")
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES)
    model = NaiveBayes().fit(hashed.transform(tags.transform(tagged)))
    # Ranked by log probability, as small probabilities round to 0; the more common tag first among equals.
    ranked = F.sort_array(F.transform(
        vector_to_array("rawPrediction"), lambda log, i: F.struct(log.alias("log"), (-i).alias("before"))), asc=False)
    best = model.transform(hashed.transform(test)).select(
        "question_id", "tags", vector_to_array("probability").alias("_p"),
        F.posexplode(F.slice(ranked, 1, k)).alias("_at", "_best"))
    named = IndexToString(inputCol="_label", outputCol="tag", labels=tags.labels).transform(
        best.withColumn("_label", (-F.col("_best.before")).cast("double")))
    return named.select(
        "question_id", (F.col("_at") + 1).alias("rank"), "tag", F.get("_p", F.col("_label").cast("int")).alias("score"),
        F.array_contains("tags", F.col("tag")).alias("correct"))


def run_acceptance_model(spark: SparkSession, root: str) -> DataFrame:
    return acceptance_model(scan_table(spark, "questions", root),
                            job_dir(spark, "acceptance_model") + "/model")


def run_answer_latency_model(spark: SparkSession, root: str) -> DataFrame:
    return answer_latency_model(scan_table(spark, "questions", root),
                                scan_table(spark, "answers", root),
                                job_dir(spark, "answer_latency_model") + "/model")


def run_tag_suggestion_model(spark: SparkSession, root: str) -> DataFrame:
    return tag_suggestions(scan_table(spark, "questions", root))
