"""Declared schemas of the community tables.

The nine delivered tables are ``questions``, ``answers``, ``post_history``,
``comments``, ``votes``, ``users``, ``badges``, ``post_links`` and
``tag_catalog``. The post tables share twenty column names but not types:
``parent_id`` is a string on questions and a number on answers, and
``accepted_answer_id``, ``answer_count``, ``favorite_count`` and
``view_count`` go the other way.

The wider warehouse layout keeps seven more post tables (wikis, election
posts and a deprecated all-posts table); they are declared here too so that
``create_tables`` can lay out the full catalogue.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

L, S, T, B = LongType(), StringType(), TimestampType(), BooleanType()


def _struct(cols: list[tuple[str, object]], required: tuple[str, ...] = ()) -> StructType:
    return StructType([StructField(n, t, n not in required) for n, t in cols])


# Column order of every post table; the type varies by variant below.
POST_COLUMNS = [
    "id", "title", "body", "accepted_answer_id", "answer_count", "comment_count",
    "community_owned_date", "creation_date", "favorite_count", "last_activity_date",
    "last_edit_date", "last_editor_display_name", "last_editor_user_id",
    "owner_display_name", "owner_user_id", "parent_id", "post_type_id", "score",
    "tags", "view_count",
]


def _post(**overrides) -> StructType:
    base = {
        "id": L, "title": S, "body": S, "accepted_answer_id": L, "answer_count": L,
        "comment_count": L, "community_owned_date": T, "creation_date": T,
        "favorite_count": L, "last_activity_date": T, "last_edit_date": T,
        "last_editor_display_name": S, "last_editor_user_id": L,
        "owner_display_name": S, "owner_user_id": L, "parent_id": L,
        "post_type_id": L, "score": L, "tags": S, "view_count": L,
    }
    base.update(overrides)
    return _struct([(c, base[c]) for c in POST_COLUMNS])


_STRING_COUNTS = dict(accepted_answer_id=S, answer_count=S, favorite_count=S, view_count=S)

QUESTIONS = _post(parent_id=S)
ANSWERS = _post(**_STRING_COUNTS)
WIKI_A = _post(parent_id=S, **_STRING_COUNTS)
WIKI_B = _post(parent_id=S, community_owned_date=S, **_STRING_COUNTS)
LEGACY_POSTS = _struct([(f.name, f.dataType) for f in _post().fields], required=("id",))

POST_HISTORY = _struct([
    ("id", L), ("creation_date", T), ("post_id", L), ("post_history_type_id", L),
    ("revision_guid", S), ("user_id", L), ("text", S), ("comment", S),
])
COMMENTS = _struct([
    ("id", L), ("text", S), ("creation_date", T), ("post_id", L), ("user_id", L),
    ("user_display_name", S), ("score", L),
])
VOTES = _struct([("id", L), ("creation_date", T), ("post_id", L), ("vote_type_id", L)])
USERS = _struct([
    ("id", L), ("display_name", S), ("about_me", S), ("age", S), ("creation_date", T),
    ("last_access_date", T), ("location", S), ("reputation", L), ("up_votes", L),
    ("down_votes", L), ("views", L), ("profile_image_url", S), ("website_url", S),
])
BADGES = _struct([
    ("id", L), ("name", S), ("date", T), ("user_id", L), ("class", L), ("tag_based", B),
])
POST_LINKS = _struct([
    ("id", L), ("creation_date", T), ("link_type_id", L), ("post_id", L), ("related_post_id", L),
])
TAG_CATALOG = _struct([
    ("id", L), ("tag_name", S), ("count", L), ("excerpt_post_id", L), ("wiki_post_id", L),
])

# The nine tables of the nightly feed, by the name they are delivered under.
DELIVERED = {
    "questions": QUESTIONS,
    "answers": ANSWERS,
    "post_history": POST_HISTORY,
    "comments": COMMENTS,
    "votes": VOTES,
    "users": USERS,
    "badges": BADGES,
    "post_links": POST_LINKS,
    "tag_catalog": TAG_CATALOG,
}

# The full warehouse catalogue: sixteen tables under their warehouse names.
CATALOGUE = {
    "badges": BADGES,
    "comments": COMMENTS,
    "post_history": POST_HISTORY,
    "post_links": POST_LINKS,
    "posts_answers": ANSWERS,
    "posts_moderator_nomination": WIKI_A,
    "posts_orphaned_tag_wiki": WIKI_A,
    "posts_privilege_wiki": WIKI_B,
    "posts_questions": QUESTIONS,
    "posts_tag_wiki": WIKI_A,
    "posts_tag_wiki_excerpt": WIKI_A,
    "posts_wiki_placeholder": WIKI_B,
    "stackoverflow_posts": LEGACY_POSTS,
    "tags": TAG_CATALOG,
    "users": USERS,
    "votes": VOTES,
}

# Table descriptions kept in the catalogue (the legacy table is deprecated).
DESCRIPTIONS = {"stackoverflow_posts": "Don't use this table - use posts_* instead"}

# Delivered name -> warehouse name, for tables that were renamed in the feed.
WAREHOUSE_NAME = {"questions": "posts_questions", "answers": "posts_answers", "tag_catalog": "tags"}
