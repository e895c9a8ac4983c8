"""Status normalisation: raw status JSON to flat posts, in one projection.

Each landed line is classified once:

* ``blank``   -- empty after trimming white space (keep-alives); dropped.
* ``malformed`` -- not a complete JSON object.
* ``missing_created_at`` -- an object without a ``created_at`` key (delete
  notices, for instance).
* ``post``    -- everything else; it becomes one flat post.

Rejects are kept with their reason instead of stopping the job.  All of it is
``from_json`` and higher-order array functions, so it runs in the JVM, works
the same on tables and streams, and parses only the fields it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodmill.functions.time import parse_created_at

_HASHTAGS = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))
_ENTITIES = T.StructType([T.StructField("hashtags", _HASHTAGS)])

STATUS_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("entities", _ENTITIES),
    T.StructField("extended_tweet", T.StructType([
        T.StructField("full_text", T.StringType()),
        T.StructField("entities", _ENTITIES),
    ])),
    T.StructField("place", T.StructType([
        T.StructField("full_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("bounding_box", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        ])),
    ])),
])

FLAT_POST_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("place_name", T.StringType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("lat", T.FloatType()),
])

POST_COLUMNS = ["msg_id", "post_id", "created_at", "event_time", "text", "hashtags",
                "place_name", "lon", "lat", "lang"]
REJECT_COLUMNS = ["msg_id", "landed_at", "reason", "value"]

BLANK_LINE = r"^[\s\p{Z}]*$"


def is_blank(value: Column) -> Column:
    """Keep-alive lines: NULL or white space only."""
    return value.isNull() | value.rlike(BLANK_LINE)


def object_keys(value: Column) -> Column:
    """Top-level keys of a line that is one complete JSON object and nothing else; NULL for other lines."""
    alone = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).cast("array<variant>")
    return F.when(F.size(alone) == 1, F.json_object_keys(value))


def is_post(value: Column) -> Column:
    """A JSON object with a ``created_at`` key.  One top-level scan of the
    line; NULL (not a post) for lines that are not JSON objects."""
    return ~is_blank(value) & F.array_contains(object_keys(value), "created_at")


def line_kind(value: Column) -> Column:
    """'blank', 'malformed', 'missing_created_at' or 'post' for a landed line."""
    keys = object_keys(value)
    return (F.when(is_blank(value), F.lit("blank"))
            .when(keys.isNull(), F.lit("malformed"))
            .when(~F.array_contains(keys, "created_at"), F.lit("missing_created_at"))
            .otherwise(F.lit("post")))


def full_text(status: Column) -> Column:
    """``extended_tweet.full_text`` when the extended form is present, else ``text``."""
    ext = status["extended_tweet"]
    return F.when(ext.isNotNull(), ext["full_text"]).otherwise(status["text"])


def extract_hashtags(status: Column) -> Column:
    """Hashtag texts from the same branch as ``full_text``; order, case and repeats kept."""
    ext = status["extended_tweet"]
    tags = F.when(ext.isNotNull(), ext["entities"]["hashtags"]).otherwise(status["entities"]["hashtags"])
    return F.coalesce(F.transform(tags, lambda h: h["text"]), F.array().cast("array<string>"))


def place_name(status: Column) -> Column:
    """``full_name + ', ' + country``; NULL when the place or either part is NULL."""
    place = status["place"]
    return F.concat(place["full_name"], F.lit(", "), place["country"])


def place_centroid(status: Column) -> tuple[Column, Column]:
    """(lon, lat): the vertex mean of the first ring for a Polygon, otherwise
    the first vertex; NULL without a place or without vertices.  A ring closed
    by repeating its first vertex counts that vertex twice."""
    box = status["place"]["bounding_box"]
    ring = F.get(box["coordinates"], 0)
    n = F.size(ring)
    polygon = box["type"] == F.lit("Polygon")

    def coord(i: int) -> Column:
        total = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + F.get(v, i))
        mean = total / n
        first = F.get(F.get(ring, 0), i)
        return F.when(n > 0, F.when(polygon, mean).otherwise(first))

    return coord(0), coord(1)


def parse_status(value: Column) -> Column:
    """The status struct of a JSON line, reading only the fields posts use."""
    return F.from_json(value, STATUS_SCHEMA)


def post_fields(s: Column) -> dict[str, Column]:
    """The flat post columns by name from a parsed status struct, plus
    ``extended``: whether the status carried a non-null extended form."""
    lon, lat = place_centroid(s)
    return {"post_id": s["id"],
            "created_at": s["created_at"],
            "event_time": parse_created_at(s["created_at"]),
            "text": full_text(s),
            "hashtags": extract_hashtags(s),
            "place_name": place_name(s),
            "place_full_name": s["place"]["full_name"],
            "lon": lon,
            "lat": lat,
            "lang": s["lang"],
            "extended": s["extended_tweet"].isNotNull()}


def parse_status_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse landed lines (``msg_id, landed_at, author_id, value``).

    Returns every input column plus ``kind`` and the flat post fields (NULL
    for lines that are not posts)."""
    is_kind_post = F.col("kind") == F.lit("post")
    classified = lines.withColumn("kind", line_kind(F.col("value"))).withColumn("_s", parse_status(F.col("value")))
    fields = post_fields(F.col("_s"))
    return classified.select(*lines.columns, "kind",
                             *[F.when(is_kind_post, c).alias(name) for name, c in fields.items()])


def flatten_status_lines(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One flat post per readable status line; re-deliveries each give a row.

    ``extra`` adds input columns (``landed_at``, ``author_id``) or the
    ``extended`` flag."""
    # The parsed struct is its own column so the line is parsed once, not per field.
    posts = lines.where(is_post(F.col("value"))).withColumn("_s", parse_status(F.col("value")))
    fields = post_fields(F.col("_s"))
    cols = [F.col("msg_id")] + [fields[c].alias(c) for c in POST_COLUMNS[1:]]
    cols += [fields[c].alias(c) if c in fields else F.col(c) for c in (extra or [])]
    return posts.select(*cols)


def status_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become posts, with the reason; keep-alives excluded."""
    value = F.col("value")
    rejected = lines.where(~is_blank(value) & ~F.coalesce(is_post(value), F.lit(False)))
    reason = F.when(object_keys(value).isNull(), F.lit("malformed")).otherwise(F.lit("missing_created_at"))
    return rejected.select("msg_id", "landed_at", reason.alias("reason"), "value")


def encode_post(posts: DataFrame) -> DataFrame:
    """Each flat post as one JSON line (``value``), NULL fields written explicitly."""
    body = F.struct(*[F.col(f.name) for f in FLAT_POST_SCHEMA.fields])
    return posts.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def decode_post(lines: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse flat JSON lines back into the six flat-post columns, after the
    columns to ``keep``; a malformed line gives all NULLs."""
    keep = keep or []
    return lines.select(*keep, F.from_json(F.col(col), FLAT_POST_SCHEMA).alias("_p")).select(*keep, "_p.*")


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose declared language equals ``lang`` exactly."""
    return posts.where(F.col("lang") == F.lit(lang))
