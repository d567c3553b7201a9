"""Who asks, who answers, and how posts are engaged with.

Answers, comments and history rows are de-duplicated by id; questions use the
current row per id. Per-post child counts are aggregated before they are
joined to posts, so a post with a huge number of votes or comments is one row
in the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.columns import (
    calendar_year,
    col,
    count_where,
    in_year,
    month_start,
    rounded_mean,
    rounded_ratio,
    share_pct,
    utc_date,
    utc_instant,
    whole_days_floor,
    whole_minutes,
)
from qalens.operators.dedup import current_questions, distinct_by_id
from qalens.operators.metrics import top_k_per_group
from qalens.operators.ordering import position_within
from qalens.operators.quantiles import exact_quantiles
from qalens.operators.tags import explode_tag_set
from qalens.sources.storage import shared_dir
from qalens.sources.tables import scan_table


def _cur(questions: DataFrame, *cols: str) -> DataFrame:
    return current_questions(questions.select(*dict.fromkeys(["id", "last_activity_date", *cols])))


def _answers(answers: DataFrame, *cols: str) -> DataFrame:
    return distinct_by_id(answers.select(*dict.fromkeys(["id", *cols])))


# ---------------------------------------------------------------- answers


def answer_rank_in_question(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Arrival order of every answer within its question, and whether it won."""
    q = _cur(questions, "creation_date", "accepted_answer_id").select(
        F.col("id").alias("question_id"), F.col("creation_date").alias("_asked"),
        "accepted_answer_id")
    a = _answers(answers, "parent_id", "creation_date")
    j = a.join(q, a["parent_id"] == q["question_id"], "inner")
    # Numbered in day buckets per question, so a question with a very large
    # share of all answers is not one task.
    j = position_within(j, "question_id", "creation_date", "id", "arrival_rank")
    return j.select(
        F.col("id").alias("answer_id"), "question_id", "arrival_rank",
        whole_minutes("_asked", "creation_date").alias("minutes_after_question"),
        F.coalesce(F.col("id") == F.col("accepted_answer_id"), F.lit(False)).alias("is_accepted"),
    )


def accepted_vs_top_voted(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """How often the accepted answer is also the best-scored answer, per year."""
    a = _answers(answers, "parent_id", "score")
    best = a.groupBy(F.col("parent_id").alias("_p")).agg(F.max("score").alias("_best"))
    q = _cur(questions, "creation_date", "accepted_answer_id").where(
        F.col("accepted_answer_id").isNotNull())
    acc = a.select(F.col("id").alias("_aid"), F.col("parent_id").alias("_aparent"),
                   F.col("score").alias("_ascore"))
    j = q.join(acc, (q["accepted_answer_id"] == acc["_aid"]) & (q["id"] == acc["_aparent"]),
               "inner").join(best, F.col("id") == best["_p"], "left")
    top = F.coalesce(F.col("_ascore") == F.col("_best"), F.lit(False))
    n = F.count(F.lit(1))
    return j.groupBy(calendar_year("creation_date").alias("year")).agg(
        n.alias("accepted_questions"),
        count_where(top).alias("accepted_is_top"),
        share_pct(count_where(top), n).alias("top_pct"),
    ).orderBy("year")


def self_answered_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Questions answered by their own asker, and how often that answer won."""
    q = _cur(questions, "creation_date", "owner_user_id", "accepted_answer_id").where(
        F.col("owner_user_id").isNotNull())
    a = _answers(answers, "parent_id", "owner_user_id").where(F.col("owner_user_id").isNotNull())
    own = (
        q.select("id", "owner_user_id", "accepted_answer_id")
        .join(a.select(F.col("id").alias("_aid"), F.col("parent_id").alias("_ap"),
                       F.col("owner_user_id").alias("_ao")),
              (F.col("id") == F.col("_ap")) & (F.col("owner_user_id") == F.col("_ao")))
        .groupBy(F.col("id").alias("_qid"))
        .agg(F.max((F.col("_aid") == F.col("accepted_answer_id"))
                   .cast("int")).alias("_own_accepted"))
    )
    j = q.join(own, q["id"] == own["_qid"], "left")
    n = F.count(F.lit(1))
    selfa = count_where(F.col("_qid").isNotNull())
    return j.groupBy(calendar_year("creation_date").alias("year")).agg(
        n.alias("questions"),
        selfa.alias("self_answered"),
        count_where(F.col("_own_accepted") == 1).alias("self_accepted"),
        share_pct(selfa, n).alias("self_answered_pct"),
    ).orderBy("year")


def accepted_answer_ids(questions: DataFrame) -> DataFrame:
    """Distinct answer ids named as accepted by a current question."""
    return _cur(questions, "accepted_answer_id").where(
        F.col("accepted_answer_id").isNotNull()).select(
        F.col("accepted_answer_id").alias("_acc")).distinct()


def top_answerers(answers: DataFrame, questions: DataFrame, users: DataFrame, year: int = 2022,
                  k: int = 100) -> DataFrame:
    """Users with the most accepted answers among their answers of one year."""
    a = _answers(answers, "owner_user_id", "creation_date").where(
        in_year("creation_date", year) & F.col("owner_user_id").isNotNull())
    acc = accepted_answer_ids(questions)
    j = a.join(acc, a["id"] == acc["_acc"], "left")
    per_user = j.groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("answers"),
        count_where(F.col("_acc").isNotNull()).alias("accepted"),
    )
    best = per_user.orderBy(F.col("accepted").desc(), F.col("answers").desc(),
                            F.col("user_id").asc()).limit(k)
    names = users.select(F.col("id").alias("_uid"), "display_name")
    return best.join(names, best["user_id"] == names["_uid"], "left").select(
        "user_id", "display_name", "answers", "accepted",
        rounded_ratio(F.col("accepted"), F.col("answers"), 4).alias("acceptance_rate"),
    ).orderBy(F.col("accepted").desc(), F.col("answers").desc(), F.col("user_id").asc())


def tag_experts(answers: DataFrame, questions: DataFrame, min_tag_questions: int = 500,
                k: int = 5) -> DataFrame:
    """Per popular tag, the users whose answers on it are most often accepted."""
    q = explode_tag_set(_cur(questions, "tags", "accepted_answer_id"))
    popular = q.groupBy(F.col("tag").alias("_t")).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_tag_questions)
    qt = q.join(popular, q["tag"] == popular["_t"], "left_semi").select(
        F.col("id").alias("_qid"), "tag", "accepted_answer_id")
    a = _answers(answers, "parent_id", "owner_user_id").where(F.col("owner_user_id").isNotNull())
    j = a.join(qt, a["parent_id"] == qt["_qid"], "inner")
    per = j.groupBy("tag", F.col("owner_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("answers"),
        count_where(F.col("id") == F.col("accepted_answer_id")).alias("accepted"),
    )
    ranked = top_k_per_group(per, ["tag"], [F.col("accepted").desc(), F.col("answers").desc(),
                                            F.col("user_id").asc()], k)
    return ranked.select("tag", "rank", "user_id", "answers", "accepted")


# ---------------------------------------------------------------- reputation

# Reputation rules of the public Q&A sites, in points per vote: every account
# starts at 1; an up vote on an answer gives its owner 10, on a question 5
# before 2019-11-13 and 10 from then on; a down vote takes 2; an accepted
# answer gives its owner 15 and the asker who accepted it 2, nothing when
# both are the same user. Up-vote points count at most 200 per user and day.
START_REPUTATION = 1
ANSWER_UP = 10
QUESTION_UP_BEFORE = 5
QUESTION_UP = 10
QUESTION_UP_CHANGE = "2019-11-13"
DOWN = -2
ACCEPTED = 15
ACCEPTING = 2
DAILY_UP_CAP = 200
ACCEPT_VOTE, UP_VOTE, DOWN_VOTE = 1, 2, 3  # vote_type_id values


def reputation_from_votes(votes: DataFrame, questions: DataFrame, answers: DataFrame,
                          users: DataFrame) -> DataFrame:
    """Each user's reputation rebuilt from the votes on their posts, against the
    stored value.

    Votes are first counted per (post, day, type) with map-side partial
    aggregation, so a post that draws a large share of all votes is one row
    per day before it meets the post owners. Points are then summed per
    (user, day), where the daily cap on up-vote points applies, and per user.
    Users known only as post owners appear with a null stored reputation;
    users without any vote keep the starting value.
    """
    v = votes.where(F.col("post_id").isNotNull()
                    & F.col("vote_type_id").isin(ACCEPT_VOTE, UP_VOTE, DOWN_VOTE))
    per_post = v.groupBy("post_id", utc_date("creation_date").alias("day"), "vote_type_id").agg(
        F.count(F.lit(1)).alias("_n"))
    q = current_questions(questions.select("id", "last_activity_date", "owner_user_id")).select(
        "id", "owner_user_id")
    a = distinct_by_id(answers.select("id", "owner_user_id", "parent_id"))
    askers = q.select(F.col("id").alias("parent_id"), F.col("owner_user_id").alias("_asker"))
    posts = q.select("id", "owner_user_id", F.lit(False).alias("_answer"),
                     F.lit(None).cast("long").alias("_asker")).unionByName(
        a.join(askers, "parent_id", "left").select(
            "id", "owner_user_id", F.lit(True).alias("_answer"), "_asker"))
    j = per_post.join(posts, per_post["post_id"] == posts["id"])
    kind = F.col("vote_type_id")
    n = F.col("_n")
    up_each = F.when(F.col("_answer"), F.lit(ANSWER_UP)).when(
        F.col("day") < F.lit(QUESTION_UP_CHANGE).cast("date"), F.lit(QUESTION_UP_BEFORE)
    ).otherwise(F.lit(QUESTION_UP))
    accepted = (kind == ACCEPT_VOTE) & F.col("_answer") & (
        F.col("_asker").isNull() | (F.col("_asker") != F.col("owner_user_id")))
    to_owner = j.select(
        F.col("owner_user_id").alias("user_id"), "day",
        F.when(kind == UP_VOTE, n * up_each).otherwise(F.lit(0)).alias("_up"),
        (F.when(kind == DOWN_VOTE, n * F.lit(DOWN))
         .when(accepted, n * F.lit(ACCEPTED)).otherwise(F.lit(0))).alias("_other"))
    to_asker = j.where(accepted & F.col("_asker").isNotNull()).select(
        F.col("_asker").alias("user_id"), "day", F.lit(0).cast("long").alias("_up"),
        (n * F.lit(ACCEPTING)).alias("_other"))
    gains = to_owner.unionByName(to_asker).where(F.col("user_id").isNotNull())
    daily = gains.groupBy("user_id", "day").agg(
        (F.least(F.sum("_up"), F.lit(DAILY_UP_CAP)) + F.sum("_other")).alias("_points"))
    rebuilt = daily.groupBy("user_id").agg(F.sum("_points").alias("_points"))
    stored = distinct_by_id(users.select("id", "reputation")).select(
        F.col("id").alias("user_id"), F.col("reputation").alias("stored_reputation"))
    out = stored.join(rebuilt, "user_id", "full")
    rebuilt_rep = F.greatest(F.lit(START_REPUTATION) + F.coalesce(F.col("_points"), F.lit(0)),
                             F.lit(START_REPUTATION)).cast("long")
    return out.select("user_id", "stored_reputation", rebuilt_rep.alias("rebuilt_reputation"),
                      (F.col("stored_reputation") - rebuilt_rep).alias("difference"))


# ---------------------------------------------------------------- users


def user_activity_summary(users: DataFrame, questions: DataFrame, answers: DataFrame,
                          comments: DataFrame, badges: DataFrame) -> DataFrame:
    """Per user: questions, answers, accepted answers, comments and badges by class.

    Each count is aggregated per user first; the joins then line up one row
    per user on the same key.
    """
    u = users.select(F.col("id").alias("user_id"), "display_name").where(
        F.col("user_id").isNotNull()).dropDuplicates(["user_id"])
    qn = _cur(questions, "owner_user_id").groupBy(F.col("owner_user_id").alias("_k")).agg(
        F.count(F.lit(1)).alias("questions"))
    acc = accepted_answer_ids(questions)
    a = _answers(answers, "owner_user_id")
    an = a.join(acc, a["id"] == acc["_acc"], "left").groupBy(
        F.col("owner_user_id").alias("_k")).agg(
        F.count(F.lit(1)).alias("answers"),
        count_where(F.col("_acc").isNotNull()).alias("accepted_answers"))
    cn = distinct_by_id(comments.select("id", "user_id")).groupBy(
        F.col("user_id").alias("_k")).agg(F.count(F.lit(1)).alias("comments"))
    bn = distinct_by_id(badges.select("id", "user_id", "class")).groupBy(
        F.col("user_id").alias("_k")).agg(
        count_where(F.col("class") == 1).alias("gold_badges"),
        count_where(F.col("class") == 2).alias("silver_badges"),
        count_where(F.col("class") == 3).alias("bronze_badges"))
    out = u
    for part in (qn, an, cn, bn):
        out = out.join(part, out["user_id"] == part["_k"], "left").drop("_k")
    counts = ["questions", "answers", "accepted_answers", "comments", "gold_badges",
              "silver_badges", "bronze_badges"]
    return out.select("user_id", "display_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def voting_graph(votes: DataFrame, vote_casts: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Who votes for whom: up and down votes per voter and author, to spot mutual or targeted voting.

    ``voter_share`` is the part of the voter's votes that this author got,
    ``author_share`` the part of the author's votes that came from this voter, and
    ``returned_votes`` how often the author voted for the voter. Votes without a known
    voter or author and votes on one's own posts are left out. Votes are added up per
    post and voter before they meet the posts, and totals per user are joined rather
    than taken in a window, so a much-voted author doesn't become one long task.
    """
    shared_dir(votes.sparkSession)
    authors = current_questions(questions.select("id", "last_activity_date", "owner_user_id")).drop("last_activity_date").unionByName(
        distinct_by_id(answers.select("id", "owner_user_id"))).select(
        F.col("id").alias("post_id"), F.col("owner_user_id").alias("author_id"))
    voters = vote_casts.where("user_id is not null").select("id", F.col("user_id").alias("voter_id"))
    cast = votes.where(F.col("vote_type_id").isin(2, 3)).select("id", "post_id", "vote_type_id").join(voters, "id").groupBy(
        "post_id", "voter_id").agg(count_where(F.col("vote_type_id") == 2).alias("up_votes"),
                                   count_where(F.col("vote_type_id") == 3).alias("down_votes"))
    pairs = cast.join(authors, "post_id").where(F.col("voter_id") != F.col("author_id")).groupBy("voter_id", "author_id").agg(
        F.sum("up_votes").alias("up_votes"), F.sum("down_votes").alias("down_votes")).withColumn(
        "_n", F.col("up_votes") + F.col("down_votes")).checkpoint()
    by_voter = pairs.groupBy("voter_id").agg(F.sum("_n").alias("_cast"))
    by_author = pairs.groupBy("author_id").agg(F.sum("_n").alias("_received"))
    back = pairs.select(F.col("author_id").alias("voter_id"), F.col("voter_id").alias("author_id"), F.col("_n").alias("_back"))
    return pairs.join(by_voter, "voter_id").join(by_author, "author_id").join(back, ["voter_id", "author_id"], "left").select(
        "voter_id", "author_id", "up_votes", "down_votes", (F.col("_n") / F.col("_cast")).alias("voter_share"),
        (F.col("_n") / F.col("_received")).alias("author_share"), F.coalesce("_back", F.lit(0)).cast("long").alias("returned_votes"))


def run_voting_graph(spark: SparkSession, root: str) -> DataFrame:
    return voting_graph(*[scan_table(spark, t, root) for t in ("votes", "vote_casts", "questions", "answers")])


def user_interaction_graph(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Weighted answerer-to-asker edges with reciprocity."""
    q = _cur(questions, "owner_user_id", "accepted_answer_id").select(
        F.col("id").alias("_qid"), F.col("owner_user_id").alias("asker_id"), "accepted_answer_id")
    a = _answers(answers, "parent_id", "owner_user_id")
    j = a.join(q, a["parent_id"] == q["_qid"], "inner").where(
        F.col("owner_user_id").isNotNull() & F.col("asker_id").isNotNull()
        & (F.col("owner_user_id") != F.col("asker_id")))
    edges = j.groupBy(F.col("owner_user_id").alias("answerer_id"), "asker_id").agg(
        F.count(F.lit(1)).alias("answers"),
        count_where(F.col("id") == F.col("accepted_answer_id")).alias("accepted"))
    rev = edges.select(F.col("answerer_id").alias("_ra"), F.col("asker_id").alias("_rq"))
    return edges.join(rev, (edges["answerer_id"] == rev["_rq"]) & (edges["asker_id"] == rev["_ra"]),
                      "left").select("answerer_id", "asker_id", "answers", "accepted",
                                     F.col("_ra").isNotNull().alias("reciprocal"))


_WS = r"(?U)\s+"


def squeeze(c: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(c, _WS, " "), r"^ | $", "")


def clean_age(c: Column | str = "age") -> Column:
    """Age in years when the text is a whole number, else null."""
    age = squeeze(col(c))
    return F.when(age.rlike(r"^[0-9]+$"), age.try_cast("bigint"))


def clean_location(c: Column | str = "location") -> Column:
    """Location with squeezed white space and one space after each comma; blank is null."""
    loc = squeeze(F.regexp_replace(squeeze(col(c)), r" ?, ?", ", "))
    return F.when(loc != "", loc)


def user_profile_cleanup(users: DataFrame) -> DataFrame:
    """Trimmed names, numeric age, normalised location, activity dates checked."""
    return users.select(
        F.col("id").alias("user_id"),
        squeeze(F.col("display_name")).alias("display_name"),
        clean_age("age").alias("age_years"),
        clean_location("location").alias("location"),
        (F.col("last_access_date") < F.col("creation_date")).alias("access_before_creation"),
    )


def _months(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def user_retention_cohorts(users: DataFrame, questions: DataFrame, answers: DataFrame,
                           comments: DataFrame) -> DataFrame:
    """Monthly sign-up cohorts and their users active in each later month."""
    u = users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_uid"), month_start("creation_date").alias("cohort_month")
    ).dropDuplicates(["_uid"])
    activity = reduce(lambda x, y: x.unionByName(y), [
        questions.select(F.col("owner_user_id").alias("user"), "creation_date"),
        answers.select(F.col("owner_user_id").alias("user"), "creation_date"),
        comments.select(F.col("user_id").alias("user"), "creation_date"),
    ]).where(F.col("user").isNotNull()).select(
        "user", month_start("creation_date").alias("month")).distinct()
    j = activity.join(u, activity["user"] == u["_uid"], "inner").withColumn(
        "months_since", (_months(F.col("month")) - _months(F.col("cohort_month"))).cast("long")
    ).where(F.col("months_since") >= 0)
    active = j.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_users"))
    size = u.groupBy(F.col("cohort_month").alias("_c")).agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(size, active["cohort_month"] == size["_c"], "inner")
    return out.select("cohort_month", "months_since", "cohort_size", "active_users",
                      share_pct(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"))


def user_sessions(questions: DataFrame, answers: DataFrame, comments: DataFrame,
                  history: DataFrame, gap_minutes: int = 30,
                  edit_types: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """Sessions of each user's activity, split after ``gap_minutes`` idle."""
    events = reduce(lambda x, y: x.unionByName(y), [
        distinct_by_id(questions.select("id", "owner_user_id", "creation_date")).select(
            F.col("owner_user_id").alias("user_id"), F.col("creation_date").alias("ts"),
            F.col("id").alias("post_id")),
        distinct_by_id(answers.select("id", "owner_user_id", "creation_date")).select(
            F.col("owner_user_id").alias("user_id"), F.col("creation_date").alias("ts"),
            F.col("id").alias("post_id")),
        distinct_by_id(comments.select("id", "user_id", "creation_date", "post_id")).select(
            "user_id", F.col("creation_date").alias("ts"), "post_id"),
        distinct_by_id(history.where(F.col("post_history_type_id").isin(list(edit_types)))
                       .select("id", "user_id", "creation_date", "post_id")).select(
            "user_id", F.col("creation_date").alias("ts"), "post_id"),
    ]).where(F.col("user_id").isNotNull() & (F.col("user_id") != -1) & F.col("ts").isNotNull())
    return sessionize(events, gap_minutes * 60_000_000)


def sessionize(events: DataFrame, gap_micros: int, bucket_micros: int = 3_600_000_000
               ) -> DataFrame:
    """Sessions of (user_id, ts, post_id) events: a session ends when the next
    event comes more than ``gap_micros`` after the previous one.

    A user's timeline is cut into fixed buckets of ``bucket_micros`` so that a
    very active user is spread over many tasks instead of one window:

    1. Inside each (user, bucket) a window marks where a gap opens a new
       local session and gives every event its local session's start.
    2. Each bucket is summarised by its first and last instant, the start of
       its last local session and whether it holds only one. A window per
       user over these summaries, at most one row per non-empty bucket, so
       bounded by the time span and not by the number of events, finds
       whether a bucket's first session continues the previous bucket's last
       one and carries the true start forward across such chains.
    3. Events take the carried start for their bucket's first local session
       and are grouped by (user, session start); the counts run partially on
       the map side.

    Events at one instant always share a session.
    """
    ts_us = F.unix_micros("ts")
    e = events.withColumn("_bucket", F.floor(ts_us / F.lit(bucket_micros)).cast("long"))
    w = Window.partitionBy("user_id", "_bucket").orderBy("ts")
    step = ts_us - F.unix_micros(F.lag("ts").over(w))
    e = e.withColumn("_new", F.coalesce((step > F.lit(gap_micros)).cast("int"), F.lit(1)))
    # Range frames give events at the same instant the same local session,
    # whatever order the sort leaves them in.
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_local", F.sum("_new").over(upto)).withColumn(
        "_local_start", F.last(F.when(F.col("_new") == 1, F.col("ts")), ignorenulls=True).over(upto))
    # The marked events feed both the bucket summaries and the final grouping;
    # storing them once in the shared checkpoint folder runs the scans, the
    # de-duplication and the windows once. The stored copy keeps its hash
    # partitioning on (user, bucket), so neither consumer shuffles it again.
    shared_dir(events.sparkSession)
    e = e.select("user_id", "ts", "post_id", "_bucket", "_local", "_local_start").checkpoint()

    buckets = e.groupBy("user_id", "_bucket").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.max("_local").alias("_locals"), F.max("_local_start").alias("_last_start"))
    wb = Window.partitionBy("user_id").orderBy("_bucket")
    joined_prev = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(wb)) <= F.lit(gap_micros)
    buckets = buckets.withColumn("_joins", F.coalesce(joined_prev, F.lit(False)))
    # Start of each bucket's last session: its own last local start, or when
    # the bucket is one session continuing the previous one, whatever that
    # one's last session started at.
    single = F.col("_locals") == 1
    own = F.when(~(single & F.col("_joins")),
                 F.when(single, F.col("_first")).otherwise(F.col("_last_start")))
    buckets = buckets.withColumn("_carry", F.last(own, ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets = buckets.select(
        "user_id", "_bucket",
        F.when(F.col("_joins"), F.lag("_carry").over(wb)).otherwise(F.col("_first"))
        .alias("_first_start"))

    j = e.join(buckets, ["user_id", "_bucket"])
    start = F.when(F.col("_local") == 1, F.col("_first_start")).otherwise(F.col("_local_start"))
    return j.groupBy("user_id", start.alias("session_start")).agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("post_id").alias("distinct_posts"))


# ---------------------------------------------------------------- engagement


def _posts(questions: DataFrame, answers: DataFrame, *cols: Column) -> DataFrame:
    q = questions.select("id", "last_activity_date", "creation_date", *cols)
    q = current_questions(q).drop("last_activity_date").withColumn("post_type", F.lit("question"))
    a = distinct_by_id(answers.select("id", "creation_date", *cols)).withColumn(
        "post_type", F.lit("answer"))
    return q.unionByName(a)


def comment_engagement(comments: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Comments per post and minutes to the first comment, per post type and year."""
    posts = _posts(questions, answers)
    c = distinct_by_id(comments.select("id", "post_id", "creation_date")).groupBy(
        F.col("post_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("creation_date").alias("_first"))
    j = posts.join(c, posts["id"] == c["_pid"], "left").withColumn(
        "year", calendar_year("creation_date")).withColumn(
        "_minutes", whole_minutes("creation_date", "_first"))
    counts = j.groupBy("post_type", "year").agg(
        F.count(F.lit(1)).alias("posts"),
        count_where(F.col("_pid").isNotNull()).alias("commented"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("comments"))
    med = exact_quantiles(j, ["post_type", "year"], "_minutes", [0.5],
                          ["median_first_comment_minutes"]).drop("n")
    return counts.join(med, ["post_type", "year"], "left").select(
        "post_type", "year", "posts", "commented", "comments",
        F.col("median_first_comment_minutes").cast("long"))


def body_code_profile(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Share of posts with code blocks and body sizes per post type and year.

    Bodies are reduced to a flag and a length before de-duplication, so no
    text crosses a shuffle.
    """
    posts = _posts(questions, answers,
                   F.col("body").contains("<pre><code>").alias("_code"),
                   F.length("body").alias("_chars"))
    n = F.count(F.lit(1))
    code = count_where(F.col("_code"))
    return posts.groupBy("post_type", calendar_year("creation_date").alias("year")).agg(
        n.alias("posts"), code.alias("with_code"), share_pct(code, n).alias("code_pct"),
        rounded_mean("_chars", 1).alias("avg_body_chars"),
        count_where(F.col("_chars").isNull()).alias("null_bodies"),
    )


def unanswered_backlog(questions: DataFrame, answers: DataFrame, as_of: str = "2022-09-26"
                       ) -> DataFrame:
    """Open questions without an answer, by tag and age band, at ``as_of``."""
    cut = utc_instant(as_of)
    q = _cur(questions, "creation_date", "tags", "view_count").where(F.col("creation_date") < cut)
    answered = answers.where(F.col("creation_date") < cut).select(
        F.col("parent_id").alias("_p")).distinct()
    q = q.join(answered, q["id"] == answered["_p"], "left_anti")
    tags = F.array_distinct(F.array_remove(F.split(F.coalesce(F.col("tags"), F.lit("")), "[|]", -1), ""))
    days = (whole_days_floor("creation_date", cut))
    band = (F.when(days <= 7, "0-7").when(days <= 30, "8-30").when(days <= 365, "31-365")
            .otherwise(">365"))
    e = q.select(F.explode(F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit(""))))
                 .alias("tag"), band.alias("age_band"), "view_count")
    counts = e.groupBy("tag", "age_band").agg(F.count(F.lit(1)).alias("questions"))
    med = exact_quantiles(e, ["tag", "age_band"], "view_count", [0.5], ["median_views"]).drop("n")
    return counts.join(med, ["tag", "age_band"], "left").select(
        "tag", "age_band", "questions", F.col("median_views").cast("long"))


def answer_survival(questions: DataFrame, answers: DataFrame, year: int = 2022,
                    horizon: int = 30) -> DataFrame:
    """Share of one year's questions still unanswered after each elapsed day.

    One scan computes every day's count at once (one conditional count per
    day of the horizon). A question without an answer never counts as answered.
    """
    q = _cur(questions.where(in_year("creation_date", year)), "creation_date")
    first = answers.groupBy(F.col("parent_id").alias("_p")).agg(F.min("creation_date").alias("_f"))
    j = q.join(first, q["id"] == first["_p"], "left").withColumn(
        "_days", F.when(F.col("_f").isNotNull(),
                        F.greatest(whole_days_floor("creation_date", "_f"), F.lit(0))))
    agg = j.agg(F.count(F.lit(1)).alias("questions"),
                *[count_where(F.col("_days") <= d).alias(f"d{d}") for d in range(horizon + 1)])
    out = agg.select("questions", F.inline(F.array(*[
        F.struct(F.lit(d).cast("long").alias("day"), F.col(f"d{d}").alias("answered_by_day"))
        for d in range(horizon + 1)])))
    return out.select("day", "questions", "answered_by_day",
                      share_pct(F.col("questions") - F.col("answered_by_day"), F.col("questions"))
                      .alias("unanswered_pct"))


# ---------------------------------------------------------------- history, badges, votes


def edit_activity(history: DataFrame) -> DataFrame:
    """Events, posts and editors per history type and year."""
    h = distinct_by_id(history.select("id", "post_history_type_id", "creation_date", "post_id",
                                      "user_id"))
    n = F.count(F.lit(1))
    return h.groupBy("post_history_type_id", calendar_year("creation_date").alias("year")).agg(
        n.alias("events"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("user_id").alias("editors"),
        share_pct(count_where(F.col("user_id") == -1), n).alias("community_share_pct"),
    )


def closure_rate_by_tag(questions: DataFrame, history: DataFrame, min_questions: int = 50
                        ) -> DataFrame:
    """Share of each tag's questions that were ever closed, by year."""
    q = explode_tag_set(_cur(questions, "creation_date", "tags"))
    closed = history.where(F.col("post_history_type_id") == 10).select(
        F.col("post_id").alias("_c")).distinct()
    j = q.join(closed, q["id"] == closed["_c"], "left")
    n = F.count(F.lit(1))
    c = count_where(F.col("_c").isNotNull())
    return j.groupBy("tag", calendar_year("creation_date").alias("year")).agg(
        n.alias("questions"), c.alias("closed"), share_pct(c, n).alias("closed_pct"),
    ).where(F.col("questions") >= min_questions)


EDIT_TYPES = (4, 5, 6)  # post history types: edit of title, body, tags
CLOSE_TYPE = 10  # post history type: post closed


def question_lifecycle(questions: DataFrame, answers: DataFrame, history: DataFrame) -> DataFrame:
    """Per current question the instants of its first answer, acceptance, first
    edit and first closing, and the whole minutes from creation to each.

    The answer and history sides are grouped minimums on the question id,
    partial on the map side, so a question with very many answers or edits
    sends one row per partition through the shuffle. Both come out hashed on
    the question id, as do the current questions, so their joins need no
    further exchange; only the acceptance lookup is keyed on the answer id.
    The accepted instant is the accepted answer's creation, null when that
    answer is not delivered. Minutes may be negative where clocks disagree.
    """
    q = current_questions(questions.select("id", "last_activity_date", "creation_date",
                                           "accepted_answer_id"))
    a = answers.where(F.col("parent_id").isNotNull() & F.col("id").isNotNull())
    first_answer = a.groupBy(F.col("parent_id").alias("id")).agg(
        F.min("creation_date").alias("first_answer_date"))
    answered_at = a.groupBy(F.col("id").alias("accepted_answer_id")).agg(
        F.min("creation_date").alias("accepted_date"))
    h = history.where(F.col("post_id").isNotNull())
    kind = F.col("post_history_type_id")
    events = h.groupBy(F.col("post_id").alias("id")).agg(
        F.min(F.when(kind.isin(*EDIT_TYPES), F.col("creation_date"))).alias("first_edit_date"),
        F.min(F.when(kind == CLOSE_TYPE, F.col("creation_date"))).alias("first_closed_date"))
    j = q.join(answered_at, "accepted_answer_id", "left").join(first_answer, "id", "left") \
        .join(events, "id", "left")
    return j.select(
        F.col("id").alias("question_id"), "creation_date", "first_answer_date", "accepted_date",
        "first_edit_date", "first_closed_date",
        whole_minutes("creation_date", "first_answer_date").alias("minutes_to_first_answer"),
        whole_minutes("creation_date", "accepted_date").alias("minutes_to_acceptance"),
        whole_minutes("creation_date", "first_edit_date").alias("minutes_to_first_edit"),
        whole_minutes("creation_date", "first_closed_date").alias("minutes_to_close"))


def badge_summary(badges: DataFrame) -> DataFrame:
    """Awards, holders and first and last award per badge name and class."""
    return badges.groupBy("name", "class", "tag_based").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count_distinct("user_id").alias("holders"),
        F.min("date").alias("first_awarded"),
        F.max("date").alias("last_awarded"),
    )


def vote_breakdown(votes: DataFrame) -> DataFrame:
    """Votes per type and month, with the share of the most-voted post.

    Votes are counted per post first (the hot post collapses on the map
    side); the top post is then the maximum of (votes, -post_id).
    """
    per_post = votes.groupBy("vote_type_id", month_start("creation_date").alias("month"),
                             "post_id").agg(F.count(F.lit(1)).alias("_n"))
    top = F.max(F.struct(F.col("_n"), (-F.col("post_id")).alias("_neg")))
    g = per_post.groupBy("vote_type_id", "month").agg(
        F.sum("_n").cast("long").alias("votes"),
        F.count(F.col("post_id")).alias("posts"),
        top.alias("_top"))
    return g.select("vote_type_id", "month", "votes", "posts",
                    (-F.col("_top._neg")).alias("top_post_id"),
                    share_pct(F.col("_top._n"), F.col("votes")).alias("top_post_share_pct"))


def revision_groups(history: DataFrame) -> DataFrame:
    """History rows made together, one record per post and revision guid."""
    h = distinct_by_id(history.select("id", "post_id", "revision_guid", "post_history_type_id",
                                      "creation_date", "user_id"))
    first_user = F.min(F.when(F.col("user_id").isNotNull(),
                              F.struct("creation_date", "id", "user_id")))
    return h.groupBy("post_id", "revision_guid").agg(
        F.array_sort(F.collect_set("post_history_type_id")).alias("types"),
        F.min("creation_date").alias("changed_at"),
        first_user.alias("_u"),
        F.count(F.lit(1)).alias("rows"),
    ).select("post_id", "revision_guid", "types", "changed_at",
             F.col("_u.user_id").alias("user_id"), "rows")


def tags_as_of(history: DataFrame, as_of: str | datetime = "2020-01-01") -> DataFrame:
    """Each question's tags as of an instant, from its tag revisions (types 3 and 6)."""
    wanted = F.col("post_history_type_id").isin(3, 6) & (F.col("creation_date") <= utc_instant(as_of))
    h = distinct_by_id(history.where(wanted).select("id", "post_id", "creation_date", "text"))
    g = h.groupBy("post_id").agg(
        F.max(F.struct("creation_date", "id", "text")).alias("_last"),
        F.count(F.lit(1)).alias("revisions"))
    text = F.col("_last.text")
    return g.select("post_id",
                    F.when(text.isNotNull(),
                           F.array_join(F.regexp_extract_all(text, F.lit("<([^>]*)>"), 1), "|"))
                    .alias("tags_as_of"),
                    "revisions",
                    F.col("_last.creation_date").alias("last_changed"))


def question_threads(questions: DataFrame, answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Each current question with its answers and all comments in one nested record.

    Comments are gathered per post first, then answers per question, so each
    shuffle is on one key. Lists are in time order; a post without comments or
    answers has an empty list. Rows on unknown posts appear nowhere.
    """
    said = distinct_by_id(comments.select("id", "post_id", "user_id", "text", "creation_date")).groupBy(
        F.col("post_id").alias("_post")).agg(F.sort_array(F.collect_list(
            F.struct("creation_date", "id", "user_id", "text"))).alias("_said"))
    listed = F.transform(F.coalesce("_said", F.array()), lambda c: F.struct(c["id"].alias("id"), c["user_id"].alias("user_id"), c["text"].alias("text")))
    a = distinct_by_id(answers.select("id", "parent_id", "owner_user_id", "body", "score", "creation_date"))
    a = a.join(said, a["id"] == said["_post"], "left").withColumn("comments", listed)
    given = a.groupBy("parent_id").agg(F.sort_array(F.collect_list(
        F.struct("creation_date", "id", "owner_user_id", "body", "score", "comments"))).alias("_given"))
    q = _cur(questions, "title", "body", "tags", "accepted_answer_id")
    q = q.join(given, q["id"] == given["parent_id"], "left").join(said, q["id"] == said["_post"], "left")
    accepted = lambda x: F.coalesce(x["id"] == F.col("accepted_answer_id"), F.lit(False))
    return q.select(
        F.col("id").alias("question_id"), "title", "body", "tags",
        F.transform(F.coalesce("_given", F.array()), lambda x: F.struct(
            x["id"].alias("id"), x["owner_user_id"].alias("owner_user_id"), x["body"].alias("body"), x["score"].alias("score"),
            accepted(x).alias("accepted"), x["comments"].alias("comments"))).alias("answers"),
        listed.alias("comments"))


def trending_questions_sliding(votes: DataFrame, questions: DataFrame, k: int = 10,
                               days: int = 7) -> DataFrame:
    """Questions with most up votes in every sliding seven-day window.

    Up votes are counted per question and day first; each day's count then
    feeds the ``days`` windows that cover it. The hot question is one row per
    day after the first aggregation.
    """
    q_ids = questions.where(F.col("id").isNotNull()).select(F.col("id").alias("_qid")).distinct()
    up = votes.where(F.col("vote_type_id") == 2)
    daily = up.join(q_ids, up["post_id"] == q_ids["_qid"], "left_semi").groupBy(
        "post_id", F.window("creation_date", "1 day").start.alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"))
    spread = daily.select("post_id", "_n", "_day",
                          F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"))
    start = F.timestamp_micros(F.unix_micros("_day") - F.col("_k") * F.lit(86_400_000_000))
    spread = spread.select("post_id", "_n", start.alias("window_start"))
    per = spread.groupBy("window_start", "post_id").agg(F.sum("_n").cast("long").alias("up_votes"))
    ranked = top_k_per_group(per, ["window_start"], [F.col("up_votes").desc(), F.col("post_id").asc()], k)
    return ranked.select("window_start", "rank", "post_id", "up_votes")


# ---------------------------------------------------------------- runners


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, name, root)


def run_answer_rank_in_question(spark, root):
    return answer_rank_in_question(_t(spark, root, "answers"), _t(spark, root, "questions"))


def run_accepted_vs_top_voted(spark, root):
    return accepted_vs_top_voted(_t(spark, root, "questions"), _t(spark, root, "answers"))


def run_self_answered_questions(spark, root):
    return self_answered_questions(_t(spark, root, "questions"), _t(spark, root, "answers"))


def run_top_answerers(spark, root):
    return top_answerers(_t(spark, root, "answers"), _t(spark, root, "questions"),
                         _t(spark, root, "users"))


def run_tag_experts(spark, root):
    return tag_experts(_t(spark, root, "answers"), _t(spark, root, "questions"))


def run_reputation_from_votes(spark, root):
    return reputation_from_votes(*[_t(spark, root, n) for n in
                                   ("votes", "questions", "answers", "users")])


def run_user_activity_summary(spark, root):
    return user_activity_summary(*[_t(spark, root, n) for n in
                                   ("users", "questions", "answers", "comments", "badges")])


def run_user_interaction_graph(spark, root):
    return user_interaction_graph(_t(spark, root, "questions"), _t(spark, root, "answers"))


def run_user_profile_cleanup(spark, root):
    return user_profile_cleanup(_t(spark, root, "users"))


def run_user_retention_cohorts(spark, root):
    return user_retention_cohorts(*[_t(spark, root, n) for n in
                                    ("users", "questions", "answers", "comments")])


def run_user_sessions(spark, root):
    return user_sessions(*[_t(spark, root, n) for n in
                           ("questions", "answers", "comments", "post_history")])


def run_comment_engagement(spark, root):
    return comment_engagement(*[_t(spark, root, n) for n in ("comments", "questions", "answers")])


def run_body_code_profile(spark, root):
    return body_code_profile(_t(spark, root, "questions"), _t(spark, root, "answers"))


def run_unanswered_backlog(spark, root):
    return unanswered_backlog(_t(spark, root, "questions"), _t(spark, root, "answers"))


def run_answer_survival(spark, root):
    return answer_survival(_t(spark, root, "questions"), _t(spark, root, "answers"))


def run_edit_activity(spark, root):
    return edit_activity(_t(spark, root, "post_history"))


def run_closure_rate_by_tag(spark, root):
    return closure_rate_by_tag(_t(spark, root, "questions"), _t(spark, root, "post_history"))


def run_question_lifecycle(spark, root):
    return question_lifecycle(_t(spark, root, "questions"), _t(spark, root, "answers"),
                              _t(spark, root, "post_history"))


def run_badge_summary(spark, root):
    return badge_summary(_t(spark, root, "badges"))


def run_vote_breakdown(spark, root):
    return vote_breakdown(_t(spark, root, "votes"))


def run_revision_groups(spark, root):
    return revision_groups(_t(spark, root, "post_history"))


def run_tags_as_of(spark, root):
    return tags_as_of(_t(spark, root, "post_history"))


def run_trending_questions_sliding(spark, root):
    return trending_questions_sliding(_t(spark, root, "votes"), _t(spark, root, "questions"))


def run_question_threads(spark, root):
    return question_threads(*(scan_table(spark, t, root) for t in ("questions", "answers", "comments")))
