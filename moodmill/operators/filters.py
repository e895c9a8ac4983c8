"""Row filters for the dashboard and for load shedding.

All are stateless predicates, so they work unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.hashing import hash_bucket

ALL = "All"
ATTENUATION_SALT = "attenuate"
MAX_ATTENUATION = 15

_SPACE = r"[\s\p{Z}]"
TRIM_PATTERN = rf"^{_SPACE}+|{_SPACE}+$"


def trim_space(c) -> F.Column:
    """Remove leading and trailing white space, line breaks and Unicode spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, TRIM_PATTERN, "")


def drop_neutral(corpus: DataFrame) -> DataFrame:
    """Keep rows whose polarity is not 2 (NULL polarities are dropped too)."""
    return corpus.where(F.col("label") != 2)


def post_city(place_col: str = "place_name") -> F.Column:
    """The part of a place name before the first comma, white space trimmed."""
    return trim_space(F.substring_index(F.col(place_col), ",", 1))


def filter_city(posts: DataFrame, cities: DataFrame, city_col: str = "city") -> DataFrame:
    """Posts whose city matches a listed name, ignoring case.

    A semi join against the distinct lower-cased names: a name listed twice
    cannot duplicate posts.  The city list is a small dimension; the planner
    broadcasts it from its measured size.
    """
    names = cities.select(F.lower(F.col(city_col)).alias("_city_key")).distinct()
    keyed = posts.withColumn("city", post_city()).withColumn("_city_key", F.lower(F.col("city")))
    return keyed.join(names, "_city_key", "left_semi").drop("_city_key")


def match_cities(posts: DataFrame, cities: DataFrame, place_col: str = "place_name",
                 city_col: str = "city") -> DataFrame:
    """Posts joined to the listed name they match (ignoring case); ``city`` is
    the listed name."""
    names = cities.select(F.col(city_col).alias("city"), F.lower(F.col(city_col)).alias("_city_key"))
    keyed = posts.withColumn("_city_key", F.lower(post_city(place_col)))
    return keyed.join(names, "_city_key").drop("_city_key")


def chosen_value(column: str, choices: list[str]) -> F.Column:
    """True where the column's exact value is chosen; ``All`` is true for every row, NULLs too."""
    if ALL in choices:
        return F.lit(True)
    return F.coalesce(F.col(column).isin(list(choices)), F.lit(False)) if choices else F.lit(False)


def has_keyword(keyword: str, text_col: str = "text") -> F.Column:
    """True where the text contains the keyword, ignoring case; an empty keyword is true for every row."""
    if not keyword:
        return F.lit(True)
    return F.coalesce(F.contains(F.lower(F.col(text_col)), F.lower(F.lit(keyword))), F.lit(False))


def is_in_city(city: str, place_col: str = "place_name") -> F.Column:
    """True where the place lies in the city, ignoring case."""
    return F.coalesce(F.lower(post_city(place_col)) == F.lower(trim_space(F.lit(city))), F.lit(False))


def filter_geotags(posts: DataFrame, places: list[str]) -> DataFrame:
    """Multi-select on the exact place name; ``All`` turns the filter off."""
    return posts.where(chosen_value("place_name", places))


def filter_subjects(posts: DataFrame, subjects: list[str], subject_col: str = "subject") -> DataFrame:
    """Multi-select on the subject; ``All`` turns the filter off."""
    return posts.where(chosen_value(subject_col, subjects))


def filter_keyword(posts: DataFrame, keyword: str, text_col: str = "text") -> DataFrame:
    """Posts whose text contains the keyword as a literal substring, ignoring
    case; an empty keyword turns the filter off."""
    return posts.where(has_keyword(keyword, text_col))


def attenuate(posts: DataFrame, x: int = 0, id_col: str = "post_id",
              salt: str = ATTENUATION_SALT) -> DataFrame:
    """Keep each post with probability ``1 / 2^x``, decided by its id alone.

    The rows kept at ``x + 1`` are a subset of those kept at ``x``, and
    re-deliveries of a status share the decision.  Rows without an id are kept
    only at ``x = 0``.
    """
    if not isinstance(x, int) or isinstance(x, bool) or not 0 <= x <= MAX_ATTENUATION:
        raise ValueError(f"attenuation must be an integer from 0 to {MAX_ATTENUATION}, got {x!r}")
    if x == 0:
        return posts
    keep = F.pmod(hash_bucket(F.col(id_col), salt), F.lit(1 << x)) == 0
    return posts.where(F.col(id_col).isNotNull() & keep)
