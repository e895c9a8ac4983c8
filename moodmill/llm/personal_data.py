"""Personal data in texts: patterns for numbers and addresses, a word tagger for what only its context tells.

Mail and IP addresses, card numbers and international phone numbers have
patterns of their own.  Names, streets, local phone numbers, birth dates and
identity numbers are found by a conditional random field, which is trained
from a small labelled table.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.word_shapes import Words, read_words
from moodmill.llm.word_tagger import WordTagger, fit_tagger
from moodmill.llm.wordhash import text_buffer

BASE_KINDS = ("email", "ip", "card", "phone")
ROWS_AT_ONCE = 1000
SPAN_TYPE = "array<struct<start: long, end: long, kind: string, base: boolean>>"

# A match starts where a run of the first character class does, or right behind another match.
LOCAL_PART = "[A-Za-z0-9._%+-]"
MAIL = re.compile(LOCAL_PART + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_START = re.compile(rf"(?<!{LOCAL_PART}){LOCAL_PART}++@")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile("[^0-9]+")


def _mails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while True:
        found = MAIL.match(text, at)
        if not found:
            start = MAIL_START.search(text, at)
            if not start:
                return
            found = MAIL.match(text, start.start())
            if not found:
                at = start.end()
                continue
        yield found.span()
        at = found.end()


def passes_luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything that the patterns find, by start and kind."""
    spans = []
    if "@" in text:
        spans += [(*span, "email") for span in _mails(text)]
    if "." in text:
        for found in IP.finditer(text):
            parts = [part.lstrip("0") for part in found[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                spans.append((*found.span(), "ip"))
    for found in DIGITS.finditer(text):
        if found.end() - found.start() >= 12:
            digits = NO_DIGIT.sub("", found[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((*found.span(), "card"))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 9 <= len(NO_DIGIT.sub("", found[0])) <= 15:
                spans.append((*found.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def learn_personal_words(labelled: DataFrame, text_col: str = "text", spans_col: str = "spans",
                         most_rows: int = 5000) -> WordTagger:
    """Fit the tagger on texts with an array of ``kind, start, end`` in characters.

    At most ``most_rows`` rows are used, chosen by a hash of their text.  Words
    that a span covers in part belong to it; rows without words teach nothing.
    """
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(spans_col).alias("spans"))
    rows = rows.orderBy(F.xxhash64("text"), "text").limit(most_rows).collect()
    words = read_words(*text_buffer(pa.array([r["text"] for r in rows], pa.string())))
    kinds = tuple(sorted({s["kind"] for r in rows for s in r["spans"] or []}))
    labels = np.zeros(len(words.starts), np.int64)
    offset = 0
    for k, row in enumerate(rows):
        own = slice(words.bounds[k], words.bounds[k + 1])
        for span in row["spans"] or []:
            start, end = (offset + len(row["text"][:span[side]].encode()) for side in ("start", "end"))
            covered = np.flatnonzero((words.ends[own] > start) & (words.starts[own] < end)) + own.start
            labels[covered] = 2 + 2 * kinds.index(span["kind"])
            labels[covered[:1]] -= 1
        offset += len(row["text"].encode())
    return fit_tagger(words, labels, kinds)


def _trim(text: bytes) -> tuple[int, int]:
    """Where a found phrase starts and ends without the marks around it."""
    start, end = 0, len(text)
    while start < end and (text[start] in b"\"'<[{|,.;:" or text[start] == ord("(") and b")" not in text[start:end]):
        start += 1
    while start < end and (text[end - 1] in b"\"'>]}|,.;:!?" or text[end - 1] == ord(")") and b"(" not in text[start:end]):
        end -= 1
    return start, end


def _apart(spans: list[tuple[int, int, str]], base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The ``spans`` that overlap none of ``base``, which come by start."""
    starts, reach = [b[0] for b in base], [0, *accumulate((b[1] for b in base), max)]
    return [s for s in spans if reach[bisect_left(starts, s[1])] <= s[0]]


def find_personal_data(docs: DataFrame, tagger: WordTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every row of ``docs``.

    ``spans`` is an array of ``start, end, kind, base`` in characters, by start
    and kind.  ``base`` tells what the patterns found; all of that stays, and
    what the tagger adds overlaps none of it.  A null, empty or blank text has
    no spans.  Repeated rows and ids give one row each; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    # Plain arrays: workers need not know this package's classes.
    model = (tagger.kinds, tagger.shapes, tagger.letters, tagger.weights, tagger.moves)

    def added(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[int, list[tuple[int, int, str]]]:
        found: dict[int, list[tuple[int, int, str]]] = {}
        for text, first, last, name in WordTagger(*model).find(words):
            begin, phrase = int(offsets[text]), data[words.starts[first]:words.ends[last - 1]].tobytes()
            start, end = _trim(phrase)
            if start < end:
                before = len(data[begin:words.starts[first] + start].tobytes().decode())
                found.setdefault(text, []).append((before, before + len(phrase[start:end].decode()), name))
        return found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                data, offsets = text_buffer(batch.column(1))
                tagged = added(data, offsets, read_words(data, offsets))
                listed, ends = [], [0]
                for k, text in enumerate(batch.column(1)):
                    base = pattern_spans(text.as_py() or "")
                    new = _apart(tagged.get(k, []), base)
                    spans = [(*s, True) for s in base] + [(*s, False) for s in new]
                    order = {name: place for place, name in enumerate((*BASE_KINDS, *model[0]))}
                    listed += sorted(spans, key=lambda s: (s[0], order[s[2]]))
                    ends.append(len(listed))
                columns = list(zip(*listed)) or [(), (), (), ()]
                types = (pa.int64(), pa.int64(), pa.string(), pa.bool_())
                fields = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                    ["start", "end", "kind", "base"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)], ["id", "spans"])

    return rows.mapInArrow(search, f"id {kind}, spans {SPAN_TYPE}").withColumnRenamed("id", id_col)
