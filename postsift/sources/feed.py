"""Strict parsing of post JSON lines, with quarantine of bad lines.

A line is parsed once into Spark's VARIANT type. It is *good* when it is one
whole JSON value (no trailing text), that value is a post object (or, where
arrays are allowed, an array of post objects), and every post has ``id_str``
as a non-empty JSON string while each other present, non-null field has its
schema type: strings for text, lang, tag text, url and description; 64-bit
integers for label, counts and user id; objects for entities and user;
arrays of objects for hashtags and urls. Unknown fields are ignored.

Blank lines yield nothing and are not errors. Every other line that is not
good is *bad*: it goes to the quarantine with its value unchanged, and never
stops the job. Good and bad lines together account for every non-blank line.

Feed lines are rows ``(source_file, line_no, arrived_at, value)``; they come
from a feed-line table or from files via :func:`read_feed_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.schemas import ENTITIES_DDL, RAW_POST_DDL, USER_DDL

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# The typed shape a validated post object is cast to.
RAW_POST_STRUCT = (
    "struct<id_str:string,text:string,lang:string,label:bigint,favorite_count:bigint,"
    f"retweet_count:bigint,entities:{ENTITIES_DDL},user:{USER_DDL}>"
)
RAW_POST_FIELDS = ["id_str", "text", "lang", "label", "favorite_count", "retweet_count", "entities", "user"]


def _type_of(v: Column, path: str) -> Column:
    """Variant type name at ``path``: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _optional(t: Column, ok: Column) -> Column:
    return t.isNull() | (t == "VOID") | ok


def _is_object(t: Column) -> Column:
    return t.startswith("OBJECT")


def _is_array(t: Column) -> Column:
    return t.startswith("ARRAY")


def _string_field(v: Column, path: str) -> Column:
    t = _type_of(v, path)
    return _optional(t, t == "STRING")


def _int_field(v: Column, path: str) -> Column:
    t = _type_of(v, path)
    return _optional(t, t.isin(INTEGER_TYPES))


def _array_of_objects(v: Column, path: str, member: str) -> Column:
    t = _type_of(v, path)
    items = F.try_variant_get(v, path, "array<variant>")
    each = F.forall(items, lambda e: _is_object(F.schema_of_variant(e)) & _string_field(e, f"$.{member}"))
    return _optional(t, _is_array(t) & F.coalesce(each, F.lit(False)))


def post_is_valid(p: Column) -> Column:
    """True when variant ``p`` is a post object whose fields all have their types."""
    id_type = _type_of(p, "$.id_str")
    entities_t, user_t = _type_of(p, "$.entities"), _type_of(p, "$.user")
    checks = [
        _is_object(F.schema_of_variant(p)),
        F.coalesce(id_type == "STRING", F.lit(False)),
        F.coalesce(F.variant_get(p, "$.id_str", "string") != "", F.lit(False)),
        _string_field(p, "$.text"), _string_field(p, "$.lang"),
        _int_field(p, "$.label"), _int_field(p, "$.favorite_count"), _int_field(p, "$.retweet_count"),
        _optional(entities_t, _is_object(entities_t)),
        _array_of_objects(p, "$.entities.hashtags", "text"),
        _array_of_objects(p, "$.entities.urls", "url"),
        _optional(user_t, _is_object(user_t)),
        _int_field(p, "$.user.id"), _string_field(p, "$.user.description"),
        _int_field(p, "$.user.followers_count"), _int_field(p, "$.user.friends_count"),
    ]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


def is_one_value(name: str) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser ignores what follows a value. Inside an array and inside an object, no trailing text passes both.
    """
    return (F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(name), F.lit("]"))) == 1, F.lit(False))
            & F.try_parse_json(F.concat(F.lit('{"v":'), F.col(name), F.lit("}"))).isNotNull())


def classify_lines(lines: DataFrame, allow_arrays: bool) -> DataFrame:
    """Add ``blank``, ``good`` and ``posts`` (array<variant>) to feed lines.

    A repeated key is valid JSON; its last value counts. Spark rejects such
    lines unless its session allows them, so this sets the session to do so.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json("value")
    kind = F.schema_of_variant(v)
    as_list = F.when(_is_object(kind), F.array(v))
    if allow_arrays:
        as_list = as_list.when(_is_array(kind), F.try_variant_get(v, "$", "array<variant>"))
    blank = F.col("value").rlike(r"\A\s*\z")
    parsed = lines.withColumn("blank", blank).withColumn("posts", F.when(~F.col("blank") & is_one_value("value"), as_list))
    good = F.coalesce(F.forall("posts", post_is_valid), F.lit(False))
    return parsed.withColumn("good", ~F.col("blank") & F.col("posts").isNotNull() & good)


def good_posts(classified: DataFrame, keep: list[str], with_element: bool = True) -> DataFrame:
    """One row per post of each good line: ``keep`` columns, element index, raw typed fields."""
    rows = classified.where("good").select(*keep, F.posexplode("posts").alias("element", "p"))
    typed = F.variant_get(F.col("p"), "$", RAW_POST_STRUCT)
    out = rows.select(*keep, F.col("element").cast("int").alias("element"), typed.alias("post"))
    cols = [*keep] + (["element"] if with_element else [])
    return out.select(*cols, *[F.col(f"post.{f}").alias(f) for f in RAW_POST_FIELDS])


def bad_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank nor good, value unchanged."""
    return classified.where(~F.col("blank") & ~F.col("good")).select("source_file", "line_no", "value")


def labelled_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("source_file").startswith("labelled/"))


def stream_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("source_file").startswith("stream/"))


def read_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw posts from JSON files that each hold one array of posts, or a single post.

    The parser would ignore what follows the first value of a file, so files are first checked to be one value; the
    two checks read tokens only and have no size limit.
    """
    files = spark.read.option("wholetext", "true").format("text").load(path).select(F.col("_metadata.file_path").alias("file"), "value")
    in_array = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), "value", F.lit("}")))
    whole = F.coalesce((in_array == 1) & (F.size(in_object) == 1), F.lit(False))
    seen = files.agg(F.count("*").alias("files"), F.min(F.when(~whole, F.col("file"))).alias("broken")).first()
    if seen.broken:
        raise ValueError(f"not one JSON value: {seen.broken}")
    if seen.files < len(files.inputFiles()):  # Spark passes over files without bytes
        raise ValueError(f"empty files in {path}")
    return spark.read.schema(RAW_POST_DDL).option("multiLine", "true").option("mode", "FAILFAST").json(path)


def read_feed_files(spark: SparkSession, path: str, layout: str = "lines", stream: bool = False) -> DataFrame:
    """Feed lines from JSON files, batch or as a stream of arriving files.

    ``layout`` is explicit: ``lines`` (JSON Lines, one value per line) or
    ``whole_file`` (each file is one JSON value, such as an array of posts).
    Each file is read whole and split into numbered lines, so line numbers are
    exact; ``arrived_at`` is the file's modification time.
    """
    reader = spark.readStream if stream else spark.read
    files = reader.option("wholetext", "true").format("text").load(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"), "value")
    if layout == "whole_file":
        return files.select("source_file", F.lit(1).cast("bigint").alias("line_no"), "arrived_at", "value")
    if layout != "lines":
        raise ValueError(f"unknown layout {layout!r}")
    lines = files.select("source_file", "arrived_at",
                         F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "arrived_at",
                        F.regexp_replace("line", "\r$", "").alias("value"))
