"""Text columns: words, tweet-aware tokens, punctuation and n-grams.

Everything here is a JVM expression (regular expressions and higher-order
array functions), so tokenising stays inside whole-stage code generation and
never crosses into Python.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters or digits.
WORD_PATTERN = r"([\p{L}\p{N}]+)"
# Maximal runs of ASCII letters.
ASCII_WORD_PATTERN = r"([A-Za-z]+)"

# Characters treated as white space besides ASCII space, tab and line breaks:
# Unicode separators (no-break space included), file/group/record/unit
# separators and next-line.
UNICODE_SPACE = r"[\p{Z}\x{1c}-\x{1f}\x{85}]"

# HTML entities decoded before tokenising; '&amp;' goes last so that an
# escaped entity such as '&amp;lt;' decodes to '&lt;' and no further.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                 ("&apos;", "'"), ("&nbsp;", " "), ("&amp;", "&")]

_WORD_CHARS = r"[\p{L}\p{N}\p{M}_]"
# Eyes, an optional nose and a mouth, either way round, or a heart; no letter or digit may touch it.
_EMOTICON = (r"(?<![\p{L}\p{N}])(?:[:;=][-^']?[()\[\]DPp/|*]|[()\[\]][-^']?[:;=]|</?3)(?![\p{L}\p{N}])")
TOKEN_PATTERN = "(" + "|".join([
    r"(?i:https?://|www\.)\S+",
    "[@#]" + _WORD_CHARS + "+",  # handles and hashtags
    _EMOTICON,
    _WORD_CHARS + r"+(?:['\x{2019}]" + _WORD_CHARS + "+)*",  # words with inner apostrophes
    r"\.\.+",
    r"\S",
]) + ")"
EMOTICON_FULL = "^" + _EMOTICON + "$"

# The 32 ASCII punctuation characters; a token equal to one of them is dropped.
ASCII_PUNCTUATION = list("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits; NULL text gives []."""
    runs = F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 1)
    return F.coalesce(F.transform(runs, lambda w: F.lower(w)), F.array().cast("array<string>"))


def ascii_words(c) -> Column:
    """Lower-cased maximal runs of ASCII letters; NULL text gives []."""
    runs = F.regexp_extract_all(_col(c), F.lit(ASCII_WORD_PATTERN), 1)
    return F.coalesce(F.transform(runs, lambda w: F.lower(w)), F.array().cast("array<string>"))


def _character(name: Column) -> Column:
    """The character of an entity name such as ``eacute``, ``#8217`` or ``#x2019``; NULL for unknown names."""
    known = F.create_map(*[F.lit(x) for pair in name2codepoint.items() for x in pair])
    code = (F.when(name.rlike("^#[0-9]{1,7}$"), F.conv(F.substring(name, 2, 7), 10, 16))
            .when(name.rlike("^#[xX][0-9A-Fa-f]{1,6}$"), F.substring(name, 3, 6))
            .otherwise(F.hex(F.try_element_at(known, name))))
    return F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")


def decode_entities(c) -> Column:
    """HTML entities, named or numeric, as the characters they stand for."""
    names = F.array_distinct(F.regexp_extract_all(_col(c), F.lit("&(#?[A-Za-z0-9]+);"), 1))
    others = F.filter(names, lambda n: n != "amp")
    out = F.aggregate(others, _col(c), lambda text, n: F.coalesce(
        F.replace(text, F.concat(F.lit("&"), n, F.lit(";")), _character(n)), text))
    out = F.when(F.size(names) > 0, out).otherwise(_col(c))
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def tweet_tokens(c) -> Column:
    """Tweet-aware tokens: URLs, handles, hashtags, words and emoticons stay whole.

    HTML entities are decoded and Unicode spaces normalised first.  Tokens are
    lower-cased except emoticons.  NULL or empty text gives [].
    """
    text = F.regexp_replace(decode_entities(_col(c)), UNICODE_SPACE, " ")
    raw = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 1)
    cased = F.transform(raw, lambda t: F.when(t.rlike(EMOTICON_FULL), t).otherwise(F.lower(t)))
    return F.coalesce(cased, F.array().cast("array<string>"))


def drop_punctuation(tokens) -> Column:
    """Drop tokens equal to one ASCII punctuation character; '...' and ':)' stay."""
    punct = F.array(*[F.lit(p) for p in ASCII_PUNCTUATION])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(punct, t))


def remove_words(tokens, stop_words: list[str]) -> Column:
    """Remove tokens whose lower case is in ``stop_words``; order and repeats kept."""
    stops = F.array(*[F.lit(w.lower()) for w in stop_words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stops, F.lower(t)))


def ngrams(tokens, n: int) -> Column:
    """Space-joined sliding n-grams; fewer than ``n`` tokens gives []."""
    toks = _col(tokens)
    count = F.size(toks) - F.lit(n) + 1
    grams = F.transform(F.sequence(F.lit(1), count),
                        lambda i: F.array_join(F.slice(toks, i, n), " "))
    return F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>"))


def term_frequencies(tokens) -> Column:
    """Distinct terms of an array with their counts: ``array<struct<term, count>>``.

    Counting inside the row keeps the per-document step free of a shuffle; the
    caller then explodes and aggregates per term with map-side combining.
    """
    toks = _col(tokens)
    return F.transform(
        F.array_distinct(toks),
        lambda t: F.struct(t.alias("term"),
                           (F.size(toks) - F.size(F.array_remove(toks, t))).cast("bigint").alias("count")))
