"""DuckDB SQL fragments that restate the text rules, for checking Spark's results.

They mirror ``postsift.functions.text`` rule for rule, in DuckDB's dialect
(RE2 regular expressions, ``lambda x:`` list functions, 1-based lists).
"""

from __future__ import annotations

from postsift.functions.stopwords import stop_words_sql_list

NOISE = r"RT|@[^ \t\n\x0B\f\r]+|http[^ \t\n\x0B\f\r]+|[-'':.]|[^\x00-\x7F]"


def strip_noise(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{NOISE}', '', 'g'), '[^a-zA-Z]+', ' ', 'g')"


def clean_strip_first(x: str) -> str:
    return f"trim(lower({strip_noise(x)}))"


def clean_lower_first(x: str) -> str:
    lowered = rf"regexp_replace(lower(coalesce({x}, '')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return strip_noise(lowered)


def tokens(s: str) -> str:
    return rf"list_filter(string_split_regex(lower(coalesce({s}, '')), '[ \t\n\x0B\f\r]+'), lambda t: t <> '')"


def drop_stop_words(arr: str) -> str:
    return f"list_filter({arr}, lambda t: lower(t) NOT IN ({stop_words_sql_list()}))"


def terms(x: str, mode: str = "lower_first") -> str:
    cleaned = clean_lower_first(x) if mode == "lower_first" else f"coalesce({clean_strip_first(x)}, '')"
    return drop_stop_words(tokens(cleaned))


def bigrams(arr: str) -> str:
    return (f"CASE WHEN len({arr}) >= 2 THEN list_transform(range(1, len({arr})), "
            f"lambda i: {arr}[i] || ' ' || {arr}[i + 1]) ELSE []::VARCHAR[] END")


def bucket(key: str, seed: int = 20) -> str:
    return f"((('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT) % 10000)::INTEGER"


def hashtags(entities: str = "entities") -> str:
    return f"coalesce(list_transform({entities}.hashtags, lambda h: lower(h.text)), []::VARCHAR[])"


def urls(entities: str = "entities") -> str:
    return f"coalesce(list_transform({entities}.urls, lambda u: u.url), []::VARCHAR[])"


def post_columns(label_sql: str) -> str:
    return f"""id_str AS id, text, coalesce(favorite_count, 0)::BIGINT AS favorite_count,
  {hashtags()} AS hashtags, {urls()} AS urls, coalesce(retweet_count, 0)::BIGINT AS retweet_count,
  coalesce("user".followers_count, 0)::BIGINT AS user_followers,
  coalesce("user".friends_count, 0)::BIGINT AS user_friends_count,
  "user".description AS user_description, ({label_sql})::BIGINT AS label, lang"""


# Labelled posts with their split side, terms and bigrams in both cleaning modes.
LABELLED_CTE = f"""labelled AS (
  SELECT row_number() OVER () AS rid, {post_columns("coalesce(label, -1)")}, {bucket("id_str")} AS bucket
  FROM posts_labelled
), split_posts AS (
  SELECT *, CASE WHEN bucket < 8000 THEN 'train' ELSE 'holdout' END AS split,
    {terms("text")} AS text_terms, {terms("user_description")} AS description_terms,
    {terms("text", "strip_first")} AS text_terms_sf,
    {terms("user_description", "strip_first")} AS description_terms_sf
  FROM labelled
), posts AS (
  SELECT *, {bigrams("text_terms")} AS text_bigrams, {bigrams("description_terms")} AS description_bigrams,
    {bigrams("text_terms_sf")} AS text_bigrams_sf, {bigrams("description_terms_sf")} AS description_bigrams_sf,
    list_filter(hashtags, lambda h: h IS NOT NULL) AS tags
  FROM split_posts
)"""


def vocabulary_cte(name: str, where: str, blocks: list[tuple[str, str, int]], min_df: int = 2) -> str:
    """CTE ``name``(block, term, rank, occurrences, doc_freq) over rows of ``posts`` matching ``where``."""
    unions = " UNION ALL ".join(
        f"SELECT '{b}' AS block, term, count(*) AS occurrences, count(DISTINCT rid) AS doc_freq "
        f"FROM (SELECT rid, unnest({col}) AS term FROM posts WHERE {where}) "
        f"WHERE term IS NOT NULL GROUP BY term"
        for b, col, _ in blocks)
    sizes = " ".join(f"WHEN '{b}' THEN {s}" for b, _, s in blocks)
    return f"""{name}_stats AS ({unions}),
{name} AS (
  SELECT block, term, rank::INTEGER AS rank, occurrences::BIGINT AS occurrences, doc_freq::BIGINT AS doc_freq
  FROM (SELECT *, row_number() OVER (PARTITION BY block ORDER BY occurrences DESC, term ASC) - 1 AS rank
        FROM {name}_stats WHERE doc_freq >= {min_df})
  WHERE rank < CASE block {sizes} END
)"""
