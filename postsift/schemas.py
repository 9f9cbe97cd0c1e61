"""Schemas of raw posts, the flat post table and the feed lines."""

from __future__ import annotations

ENTITIES_DDL = "struct<hashtags:array<struct<text:string>>,urls:array<struct<url:string>>>"
USER_DDL = "struct<id:bigint,description:string,followers_count:bigint,friends_count:bigint>"

# A raw labelled post as it arrives in JSON.
RAW_POST_DDL = (
    "id_str string, text string, lang string, label bigint, favorite_count bigint, "
    f"retweet_count bigint, entities {ENTITIES_DDL}, user {USER_DDL}"
)

# The flat eleven-column post table every feature recipe reads.
POST_COLUMNS = [
    "id", "text", "favorite_count", "hashtags", "urls", "retweet_count",
    "user_followers", "user_friends_count", "user_description", "label", "lang",
]

POST_TABLE_DDL = (
    "id string, text string, favorite_count bigint, hashtags array<string>, urls array<string>, retweet_count bigint, "
    "user_followers bigint, user_friends_count bigint, user_description string, label bigint, lang string"
)

FEED_LINE_DDL = "source_file string, line_no bigint, arrived_at timestamp, value string"

# Label of a row that carries no class, such as a live post.
UNLABELLED = -1
