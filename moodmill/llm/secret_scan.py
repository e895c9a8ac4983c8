"""Credentials in texts, told apart from widely copied examples, in Spark SQL only.

Patterns find candidates with their places in the text.  The SHA-256 of every
candidate value is then counted over the whole corpus by distinct repositories
and owners: a value that many owners have is a copied example, one that stays
with a few owners looks live.  Long mixed tokens without any telling context
are reported only if they look live in this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.staging import ROW, free_name, stage, stage_numbered

#: kind -> (pattern, least length of the value); the value is the last group, or all of the match.
PATTERNS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
               r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 12),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])"
               r"[A-Za-z0-9+/_=-]{24,}", 24),
}
BASE_KINDS = ("assign", "access", "hex")
ASSIGN_VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?(.*)$"""
#: Values of at least so many owners are copied examples.
COPIED_OWNERS = 3


def _matches(text: Column, pattern: str) -> Column:
    """Every match with the number of characters since the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.element_at(F.transform(F.array(found), lambda m: F.when(F.size(m) == 0, F.lit(None)).otherwise(
        F.arrays_zip(m.alias("value"), F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap")))), 1)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source",
                 owner_col: str = "source", copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """``id_col, spans`` for every row of ``docs``.

    ``spans`` is an array of ``start, order, kind, end, base, owners,
    repositories, live, covered``, by start and kind; it is empty for a text
    without findings, such as a null or empty one.  ``covered`` is where the
    spans before it end.  ``live`` is true for values that fewer than
    ``copied_owners`` owners have; nulls in the owner and repository columns
    count as one owner and one repository.  Repeated rows get equal results.
    """
    numbered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
                           F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
    text = F.coalesce(F.col("text"), F.lit(""))
    found = stage(numbered.select("id", "repository", "owner", F.monotonically_increasing_id().alias("row"), *[
        _matches(text, pattern).alias(kind) for kind, (pattern, _) in PATTERNS.items()]), "secret-matches")

    kinds = F.array(*[F.struct(F.lit(k).alias("order"), F.lit(kind).alias("kind"), F.lit(least).alias("least"),
                               F.col(kind).alias("found")) for k, (kind, (_, least)) in enumerate(PATTERNS.items())])
    spans = found.where(" or ".join(f"{kind} is not null" for kind in PATTERNS)).select(
        "row", "repository", "owner", F.explode(kinds).alias("k")).select(
        "row", "repository", "owner", "k.order", "k.kind", "k.least", F.posexplode("k.found").alias("at", "m")).select(
        "*", F.col("m.value").alias("match"), F.col("m.gap").alias("gap")).where("match is not null")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    value = F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGN_VALUE, 1)).otherwise(F.col("match"))
    spans = spans.withColumn("end", end).withColumn("value", value).where(F.length("value") >= F.col("least"))
    spans = stage(spans.select("row", "repository", "owner", "order", "kind", F.col("kind").isin(*BASE_KINDS).alias("base"),
                               (F.col("end") - F.length("match")).alias("start"), "end",
                               F.sha2("value", 256).alias("digest")), "secret-spans")

    pairs = spans.groupBy("digest", "owner", "repository").agg(F.count("*").alias("n"))
    owners = pairs.groupBy("digest", "owner").agg(F.count("*").alias("n")).groupBy("digest").agg(
        F.count("*").alias("owners"))
    repositories = pairs.groupBy("digest", "repository").agg(F.count("*").alias("n")).groupBy("digest").agg(
        F.count("*").alias("repositories"))
    judged = spans.join(owners, "digest").join(repositories, "digest").withColumn(
        "live", F.col("owners") < copied_owners)

    # A span without context counts only if it is live and no other one overlaps it.
    order = Window.partitionBy("row").orderBy("start", "order")
    before = F.max(F.when(F.col("base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    judged = judged.withColumn("before", before).withColumn("after", after).where(
        "base or (live and coalesce(before, 0) <= start and coalesce(after, end) >= end)")
    covered = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    judged = judged.withColumn("covered", covered)
    fields = ["start", "order", "kind", "end", "base", "owners", "repositories", "live", "covered"]
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("spans"))
    kind = listed.schema["spans"].dataType
    return found.select("id", "row").join(listed, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(kind)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(rows: DataFrame, found: DataFrame, row_col: str, text_col: str = "text") -> DataFrame:
    """``rows`` with the spans that ``scan_secrets`` found in them masked, joined by the unique ``row_col``."""
    text, spans = F.col(text_col), free_name(rows, "found spans")

    def part(s: Column) -> Column:
        gap = F.substring(text, s["covered"].cast("int") + 1, (s["start"] - s["covered"]).cast("int"))
        mark = F.when(s["live"], "<secret>").otherwise("<example-secret>")
        return F.when(s["start"] >= s["covered"], F.concat(gap, mark)).otherwise("")

    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])).cast("int") + 1, F.length(text))
    masked = F.when(F.col(spans).isNull(), text).otherwise(
        F.concat(F.array_join(F.transform(spans, part), ""), rest))
    listed = found.where(F.size("spans") > 0).select(row_col, F.col("spans").alias(spans))
    return rows.join(listed, row_col, "left").withColumn(text_col, masked).select(*rows.columns)


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source",
                 owner_col: str = "source") -> DataFrame:
    """``docs`` with every found span replaced by ``<secret>``, or ``<example-secret>`` if it is widely copied.

    Overlapping spans are replaced once.  All rows stay; ids may be null or repeated.
    """
    row = free_name(docs, ROW)
    rows = stage_numbered(docs, "numbered-texts", row)
    return mask_spans(rows, scan_secrets(rows, row, text_col, repository_col, owner_col), row, text_col).drop(row)
