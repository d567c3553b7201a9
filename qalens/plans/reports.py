"""The acceptance reports.

Three questions drive them: which tags and tag strings get questions resolved
(``best_tags``, ``worst_tags``, ``best_tag_combinations``,
``most_answered_tags``, ``acceptance_by_tag_count``), how two technologies
trend and compare (``answer_ratio_yoy``, ``acceptance_rate_yoy``,
``compare_cohorts``, ``tag_exclusivity``), and which properties of a post go
with an accepted answer (``content_factors``, ``weekend_effect``,
``engagement_velocity``, ``unedited_share``).

Every report works on the current row of each question: re-delivered
snapshots are collapsed first (``current_questions``). Each function takes
DataFrames and parameters and returns a lazy DataFrame; ``run_<name>`` reads
the tables from a folder and calls it.

Accepted means ``accepted_answer_id`` is not null; the id is not looked up.
Rates are rounded half up on the exact ratio.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.columns import (
    accepted_flag,
    between_instants,
    calendar_year,
    comment_bucket,
    count_where,
    curation_bucket,
    day_of_week,
    day_type_bucket,
    in_range,
    in_year,
    in_years,
    latency_bucket,
    length_bucket,
    percent_change,
    rounded_mean,
    rounded_ratio,
    score_bucket,
    share_pct,
    tag_count,
    whole_minutes,
)
from qalens.operators.dedup import current_questions
from qalens.operators.metrics import (
    acceptance_by,
    accepted_count,
    factor_breakdown,
    group_metrics,
    previous_period,
    share_of_total,
    top_k,
)
from qalens.operators.tags import explode_tag_set, explode_tags
from qalens.sources.tables import scan_table

REPORT_COLUMNS = ["id", "creation_date", "tags", "answer_count", "accepted_answer_id"]


def questions_of_year(questions: DataFrame, year: int, *cols: str) -> DataFrame:
    """Current questions created in ``year`` (UTC), narrowed to ``cols``.

    All snapshots of a question carry its creation instant, so the filter comes
    before they are merged and reaches the scan.
    """
    return current_questions(questions.where(in_year("creation_date", year)).select(
        *{"id", "last_activity_date", "creation_date", *cols}))


# ---------------------------------------------------------------- tag rankings


def tagged_questions_of_year(questions: DataFrame, year: int) -> DataFrame:
    return questions_of_year(questions, year, *REPORT_COLUMNS).where(F.col("tags").isNotNull())


def tag_metrics(q: DataFrame) -> DataFrame:
    """Per tag piece (repeats count twice): volume, answers, accepted, means."""
    return group_metrics(explode_tags(q), "tag")


def combination_metrics(q: DataFrame) -> DataFrame:
    """The same per raw tag string."""
    return group_metrics(q.where(F.col("tags").isNotNull()), "tags")


def best_tags(questions: DataFrame, year: int = 2022, min_tag: int = 75, min_combo: int = 20,
              k: int = 20) -> DataFrame:
    """Single tags and whole tag strings ranked together by acceptance rate."""
    q = tagged_questions_of_year(questions, year)
    cols = ["question_volume", "total_answers", "total_accepted"]
    single = (
        tag_metrics(q).where(F.col("question_volume") >= min_tag)
        .select(F.lit("Individual Tag").alias("dimension_type"),
                F.col("tag").alias("dimension_name"), *cols,
                F.col("avg_answers").alias("avg_answers_per_question"), "accepted_rate")
    )
    combos = (
        combination_metrics(q).where(F.col("question_volume") >= min_combo)
        .select(F.lit("Tag Combination").alias("dimension_type"),
                F.col("tags").alias("dimension_name"), *cols,
                F.col("avg_answers").alias("avg_answers_per_question"), "accepted_rate")
    )
    order = [F.col("accepted_rate").desc_nulls_last(), F.col("question_volume").desc(),
             F.col("dimension_type").asc(), F.col("dimension_name").asc()]
    return top_k(single.unionByName(combos), order, k)


def worst_tags(questions: DataFrame, year: int = 2022, min_tag: int = 75, k: int = 20) -> DataFrame:
    """Tags with enough questions and the lowest acceptance rate."""
    m = tag_metrics(tagged_questions_of_year(questions, year))
    m = m.where(F.col("question_volume") >= min_tag).select(
        "tag", "question_volume", "avg_answers", "accepted_rate")
    return top_k(m, [F.col("accepted_rate").asc_nulls_last(), F.col("tag").asc()], k)


def best_tag_combinations(questions: DataFrame, year: int = 2022, min_combo: int = 20,
                          k: int = 20) -> DataFrame:
    """Best-accepted tag strings of two or more pieces."""
    m = combination_metrics(tagged_questions_of_year(questions, year))
    m = (
        m.withColumn("tags_count", tag_count("tags"))
        .where((F.col("tags_count") > 1) & (F.col("question_volume") >= min_combo))
        .select(F.col("tags").alias("tag_combination"), "tags_count", "question_volume",
                "avg_answers", "accepted_rate")
    )
    return top_k(m, [F.col("accepted_rate").desc_nulls_last(), F.col("tag_combination").asc()], k)


def most_answered_tags(questions: DataFrame, year: int = 2022, min_tag: int = 75,
                       k: int = 20) -> DataFrame:
    """Tags ranked by mean answers per question."""
    m = tag_metrics(tagged_questions_of_year(questions, year))
    m = m.where(F.col("question_volume") >= min_tag).select(
        "tag", "question_volume", "total_answers", "avg_answers", "accepted_rate")
    order = [F.col("avg_answers").desc_nulls_last(), F.col("question_volume").desc(),
             F.col("tag").asc()]
    return top_k(m, order, k)


def acceptance_by_tag_count(questions: DataFrame, year: int = 2022) -> DataFrame:
    """Acceptance by number of tag pieces: compound against single tags."""
    q = tagged_questions_of_year(questions, year).withColumn("tags_count", tag_count("tags"))
    return acceptance_by(q, "tags_count", volume="question_volume").orderBy("tags_count")


# ---------------------------------------------------------------- trends


def single_tag_questions(questions: DataFrame, tags: Sequence[str], *cols: str) -> DataFrame:
    """Current questions whose whole tag string is one of ``tags``."""
    cur = current_questions(
        questions.select(*{"id", "last_activity_date", "creation_date", "tags", *cols}))
    return cur.where(F.col("tags").isin(list(tags)))


def annual_series(questions: DataFrame, tags: Sequence[str], start, end) -> DataFrame:
    q = single_tag_questions(questions.where(between_instants("creation_date", start, end)), tags,
                             "answer_count", "accepted_answer_id")
    n = F.count(F.lit(1))
    return q.groupBy(calendar_year("creation_date").alias("year"),
                     F.col("tags").alias("tag_name")).agg(
        n.alias("total_questions"),
        rounded_ratio(F.sum("answer_count"), n, 4).alias("q_a_ratio"),
        rounded_ratio(accepted_count(), n, 4).alias("accepted_rate"),
    )


def answer_ratio_yoy(questions: DataFrame, tags: Sequence[str] = ("python", "dbt"),
                     start: str = "2012-01-01", end: str = "2022-12-31") -> DataFrame:
    """Answers per question by tag and year, with change on the previous present year."""
    s = previous_period(annual_series(questions, tags, start, end),
                        "q_a_ratio", "tag_name", "year", "_prev")
    return s.select("year", "tag_name", "total_questions", "q_a_ratio",
                    percent_change(F.col("q_a_ratio"), F.col("_prev")).alias("ratio_yoy_pct")
                    ).orderBy("tag_name", "year")


def acceptance_rate_yoy(questions: DataFrame, tags: Sequence[str] = ("python", "dbt"),
                        start: str = "2012-01-01", end: str = "2022-12-31") -> DataFrame:
    """Acceptance rate by tag and year, with relative change on the previous present year."""
    s = previous_period(annual_series(questions, tags, start, end),
                        "accepted_rate", "tag_name", "year", "_prev")
    return s.select("year", "tag_name", "total_questions", "accepted_rate",
                    percent_change(F.col("accepted_rate"), F.col("_prev")).alias("rate_yoy_pct")
                    ).orderBy("tag_name", "year")


def compare_cohorts(questions: DataFrame, tags: Sequence[str] = ("python", "dbt"),
                    years: tuple[int, int] = (2020, 2022)) -> DataFrame:
    """Volume, acceptance, score and reach of single-tag cohorts side by side."""
    q = single_tag_questions(questions.where(in_years("creation_date", years[0], years[1])), tags,
                             "answer_count", "accepted_answer_id", "score", "view_count")
    n = F.count(F.lit(1))
    return q.groupBy(F.col("tags").alias("technology")).agg(
        n.alias("total_questions"),
        rounded_mean("answer_count", 2).alias("avg_answers_per_q"),
        rounded_ratio(accepted_count(), n, 4).alias("accepted_rate"),
        rounded_mean("score", 2).alias("avg_score"),
        rounded_mean("view_count", 0).alias("avg_views_per_q"),
        rounded_ratio(F.sum("answer_count"), F.sum("view_count"), 4, scale=1000)
        .alias("answers_per_1k_views"),
    ).orderBy(F.col("total_questions").desc(), "technology")


def tag_exclusivity(questions: DataFrame, tags: Sequence[str] = ("python", "dbt"),
                    years: tuple[int, int] = (2012, 2022)) -> DataFrame:
    """Share of a tag's questions that carry other tags and so miss exact-match reports."""
    q = current_questions(questions.where(in_years("creation_date", years[0], years[1])).select(
        "id", "last_activity_date", "tags"))
    t = explode_tag_set(q).where(F.col("tag").isin(list(tags)))
    n = F.count(F.lit(1))
    excl = count_where(F.col("tags") == F.col("tag"))
    return t.groupBy("tag").agg(
        n.alias("tagged_questions"),
        excl.alias("exclusive_questions"),
        share_pct(n - excl, n).alias("excluded_pct"),
    )


# ---------------------------------------------------------------- post properties


def edited_posts(history: DataFrame, year: int, edit_types: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """Distinct post ids edited within ``year``; aggregated before any join."""
    return (
        history.where(F.col("post_history_type_id").isin(list(edit_types))
                      & in_year("creation_date", year))
        .select(F.col("post_id").alias("_edited_id")).distinct()
        .withColumn("_edited", F.lit(True))
    )


def with_edit_status(q: DataFrame, history: DataFrame, year: int,
                     edit_types: Sequence[int]) -> DataFrame:
    e = edited_posts(history, year, edit_types)
    return q.join(e, q["id"] == e["_edited_id"], "left").withColumn(
        "curation", curation_bucket(F.coalesce(F.col("_edited"), F.lit(False))))


def content_factors(questions: DataFrame, history: DataFrame, year: int = 2022,
                    edit_types: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """Acceptance by body length, edit status and score sign.

    The body is reduced to its length bucket before the snapshots are
    collapsed, so no text is shuffled.
    """
    q = current_questions(questions.where(in_year("creation_date", year)).select(
        "id", "last_activity_date", "accepted_answer_id", "score", length_bucket("body").alias("length")))
    q = with_edit_status(q, history, year, edit_types).withColumn("sign", score_bucket("score"))
    out = factor_breakdown(q, [("Body Length", "length"), ("Curation Status", "curation"),
                               ("Community Score", "sign")])
    return out.select("factor_type", "factor_value", "accepted_rate").orderBy(
        F.col("factor_type").asc(), F.col("accepted_rate").desc(), F.col("factor_value").asc())


def unedited_share(questions: DataFrame, history: DataFrame, year: int = 2022,
                   edit_types: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """Share of the year's questions never edited within the year."""
    q = questions_of_year(questions, year)
    q = with_edit_status(q, history, year, edit_types)
    counts = q.groupBy(F.col("curation").alias("status")).agg(
        F.count(F.lit(1)).alias("questions"))
    return share_of_total(counts, "questions").orderBy("status")


def weekend_effect(questions: DataFrame, year: int = 2022) -> DataFrame:
    """Volume share and acceptance of weekend against weekday questions (UTC)."""
    q = questions_of_year(questions, year, "accepted_answer_id")
    a = acceptance_by(q, day_type_bucket("creation_date").alias("day_type"),
                      volume="total_questions")
    a = share_of_total(a, "total_questions", "volume_share_pct")
    return a.select("day_type", "total_questions", "volume_share_pct", "accepted_rate").orderBy(
        F.col("accepted_rate").desc(), "day_type")


def acceptance_change_drivers(questions: DataFrame, tags: Sequence[str] = ("python", "dbt")) -> DataFrame:
    """Each year's change in acceptance, split into a changed share of newcomers and changed rates of both groups.

    A newcomer's question is the first of its owner. That is a grouped minimum, so an
    owner with very many questions is reduced before the shuffle. Populations are all
    questions with an owner and those with exactly one of ``tags``.
    """
    q = current_questions(questions.select(
        "id", "last_activity_date", "creation_date", "owner_user_id", "tags", "accepted_answer_id")).where("owner_user_id is not null")
    firsts = q.groupBy("owner_user_id").agg(F.min(F.struct("creation_date", "id")).alias("_f")).select(F.col("_f.id").alias("_first"))
    q = q.join(firsts, q["id"] == firsts["_first"], "left").select(
        calendar_year("creation_date").alias("year"), F.col("_first").isNotNull().alias("newcomer"),
        F.col("accepted_answer_id").isNotNull().cast("double").alias("good"),
        F.explode(F.array_compact(F.array(F.lit("all"), F.when(F.col("tags").isin(list(tags)), F.col("tags"))))).alias("population"))
    new, old = F.col("newcomer"), ~F.col("newcomer")
    years = q.groupBy("population", "year").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(new).alias("newcomers"), F.avg("good").alias("accepted_rate"),
        F.avg(F.when(new, F.col("good"))).alias("_new"), F.avg(F.when(old, F.col("good"))).alias("_old"))
    # One row per population and year.
    before = Window.partitionBy("population").orderBy("year")
    share = F.col("newcomers") / F.col("questions")
    pairs = years.withColumn("_s", share).select("*", *[F.lag(c).over(before).alias(f"{c}0") for c in ("_s", "accepted_rate", "_new", "_old")])

    def effects(rate: str, now: Column, then: Column) -> tuple[Column, Column]:
        r, r0 = (F.coalesce(a, b, F.lit(0.0)) for a, b in ((rate, f"{rate}0"), (f"{rate}0", rate)))
        return (now - then) * (r + r0) / 2, (r - r0) * (now + then) / 2

    first, second = effects("_new", F.col("_s"), F.col("_s0")), effects("_old", 1 - F.col("_s"), 1 - F.col("_s0"))
    tidy = lambda c: F.when(F.abs(c) < 1e-12, 0.0).otherwise(c)
    return pairs.select(
        "population", "year", "questions", "newcomers", "accepted_rate", tidy(F.col("accepted_rate") - F.col("accepted_rate0")).alias("rate_change"),
        tidy(first[0] + second[0]).alias("mix_effect"), tidy(first[1] + second[1]).alias("group_effect"))


def first_answers(answers: DataFrame, start=None, end=None) -> DataFrame:
    """Earliest answer time per question, optionally within a range of instants.

    A grouped minimum with map-side partial aggregation: one row per question
    and partition crosses the shuffle, however many answers a question has.
    """
    a = answers
    if start is not None:
        a = a.where(in_range("creation_date", start, end))
    return a.groupBy(F.col("parent_id").alias("question_id")).agg(
        F.min("creation_date").alias("first_answer_date"))


def engagement_velocity(questions: DataFrame, answers: DataFrame, year: int = 2022) -> DataFrame:
    """Acceptance by comment count and by minutes to the first answer in the year."""
    q = questions_of_year(questions, year, "accepted_answer_id", "comment_count")
    comments = acceptance_by(q, comment_bucket("comment_count").alias("metric_bucket")).select(
        F.lit("1. Comment Velocity").alias("metric_type"), "metric_bucket", "volume",
        "accepted_rate")
    fa = first_answers(answers, date(year, 1, 1), date(year + 1, 1, 1))
    timed = q.join(fa, q["id"] == fa["question_id"], "inner").withColumn(
        "minutes", whole_minutes("creation_date", "first_answer_date"))
    latency = acceptance_by(timed, latency_bucket("minutes").alias("metric_bucket")).select(
        F.lit("2. Answer Latency").alias("metric_type"), "metric_bucket", "volume",
        "accepted_rate")
    return comments.unionByName(latency).orderBy(
        F.col("metric_type").asc(), F.col("accepted_rate").desc(), F.col("metric_bucket").asc())


FACTORS = ("edited", "medium_body", "weekend", "positive_score", "fast_answer")


def adjusted_factor_effects(questions: DataFrame, answers: DataFrame, history: DataFrame,
                            edit_types: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """Acceptance with a quality minus without it, plain and with all else held equal.

    Questions are first counted per year and combination of qualities, a few
    dozen cells a year. A quality's strata are the cells that agree in all but
    that quality; each weighs a * b / (a + b) for its a questions with and b
    without. Whether an answer came fast is only asked of answered questions.
    """
    q = current_questions(questions.select(
        "id", "last_activity_date", "creation_date", "accepted_answer_id",
        F.coalesce(F.col("score") > 0, F.lit(True)).alias("positive_score"),
        F.coalesce(F.length("body").between(500, 1500), F.lit(False)).alias("medium_body"))).withColumn(
        "year", calendar_year("creation_date"))
    edits = history.where(F.col("post_history_type_id").isin(list(edit_types))).select(
        F.col("post_id").alias("_post"), calendar_year("creation_date").alias("_year")).distinct()
    q = q.join(edits, (F.col("id") == F.col("_post")) & (F.col("year") == F.col("_year")), "left").join(
        first_answers(answers), F.col("id") == F.col("question_id"), "left")
    minutes = whole_minutes("creation_date", "first_answer_date")
    cells = q.select(
        "year", "positive_score", "medium_body", "accepted_answer_id",
        F.col("_post").isNotNull().alias("edited"), day_of_week("creation_date").isin(1, 7).alias("weekend"),
        F.coalesce(minutes < 15, F.lit(False)).alias("fast_answer"),
        F.col("first_answer_date").isNotNull().alias("answered"),
    ).groupBy("year", "answered", *FACTORS).agg(
        F.count(F.lit(1)).alias("n"), F.count("accepted_answer_id").alias("accepted"))
    counted = F.lit(True)
    rows = cells.select("n", "accepted", F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).alias("has"),
                 (F.col("answered") if f == "fast_answer" else counted).alias("counted"),
                 F.array(F.col("year").cast("string"), *[F.col(o).cast("string") for o in FACTORS if o != f])
                 .alias("stratum")) for f in FACTORS])).alias("f")).select("n", "accepted", "f.*")
    total = lambda c, has: F.coalesce(F.sum(F.when(F.col("counted") & (F.col("has") == has), F.col(c))), F.lit(0))
    strata = rows.groupBy("factor", "stratum").agg(
        total("n", True).alias("a"), total("accepted", True).alias("ya"),
        total("n", False).alias("b"), total("accepted", False).alias("yb"))
    difference = F.try_divide("ya", "a") - F.try_divide("yb", "b")
    weight = F.try_divide(F.col("a") * F.col("b"), F.col("a") + F.col("b"))
    return strata.groupBy("factor").agg(
        F.sum("a").alias("with_factor"), F.sum("b").alias("without_factor"),
        (F.try_divide(F.sum("ya"), F.sum("a")) - F.try_divide(F.sum("yb"), F.sum("b"))).alias("raw_difference"),
        F.try_divide(F.sum(weight * difference), F.sum(weight)).alias("adjusted_difference"))


# ---------------------------------------------------------------- runners


def _q(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, "questions", root)


def run_best_tags(spark: SparkSession, root: str) -> DataFrame:
    return best_tags(_q(spark, root))


def run_worst_tags(spark: SparkSession, root: str) -> DataFrame:
    return worst_tags(_q(spark, root))


def run_best_tag_combinations(spark: SparkSession, root: str) -> DataFrame:
    return best_tag_combinations(_q(spark, root))


def run_most_answered_tags(spark: SparkSession, root: str) -> DataFrame:
    return most_answered_tags(_q(spark, root))


def run_acceptance_by_tag_count(spark: SparkSession, root: str) -> DataFrame:
    return acceptance_by_tag_count(_q(spark, root))


def run_answer_ratio_yoy(spark: SparkSession, root: str) -> DataFrame:
    return answer_ratio_yoy(_q(spark, root))


def run_acceptance_rate_yoy(spark: SparkSession, root: str) -> DataFrame:
    return acceptance_rate_yoy(_q(spark, root))


def run_compare_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return compare_cohorts(_q(spark, root))


def run_tag_exclusivity(spark: SparkSession, root: str) -> DataFrame:
    return tag_exclusivity(_q(spark, root))


def run_content_factors(spark: SparkSession, root: str) -> DataFrame:
    return content_factors(_q(spark, root), scan_table(spark, "post_history", root))


def run_unedited_share(spark: SparkSession, root: str) -> DataFrame:
    return unedited_share(_q(spark, root), scan_table(spark, "post_history", root))


def run_weekend_effect(spark: SparkSession, root: str) -> DataFrame:
    return weekend_effect(_q(spark, root))


def run_engagement_velocity(spark: SparkSession, root: str) -> DataFrame:
    return engagement_velocity(_q(spark, root), scan_table(spark, "answers", root))


def run_adjusted_factor_effects(spark, root):
    return adjusted_factor_effects(*(scan_table(spark, t, root) for t in ("questions", "answers", "post_history")))


def run_acceptance_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return acceptance_change_drivers(scan_table(spark, "questions", root))
