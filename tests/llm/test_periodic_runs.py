"""Periodic runs against a brute-force search, on small texts made up for the tests."""

import random
import re

import pytest

from moodmill.llm import periodic_runs
from moodmill.llm.periodic_runs import find_periodic_runs


def brute_force(words, least):
    runs = set()
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end - start + q >= max(least, 2 * q):
                inner = words[start:end + q]
                if not any(inner[p:] == inner[:-p] for p in range(1, q)):
                    runs.add((start, len(inner), q))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "A a " * 9, "é🙂\x0bß x " * 7, "x" * 3000 + " b\n" * 40]
    for k in range(150):
        letters = "ab" if k % 3 else "abcdefgh"
        words = rng.choices(letters, k=rng.randint(1, 60))
        part = words[rng.randint(0, len(words) - 1):][:rng.randint(1, 20)]
        texts.append(" ".join(rng.choices(letters, k=5) + part * rng.randint(1, 8) + words))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 13:
        fibonacci.append(fibonacci[-1] + " " + fibonacci[-2])
    return texts + [fibonacci[-1]]


@pytest.mark.parametrize("least,words_at_once", [(12, 1 << 19), (12, 100), (5, 1 << 19), (1, 1 << 19)])
def test_runs_match_brute_force(spark, monkeypatch, least, words_at_once):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", words_at_once)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 1, "z") for k, t in enumerate(texts)], "doc_id long, text string, id int, runs string")
    got = {r["doc_id"]: r for r in find_periodic_runs(docs.repartition(3), least_words=least).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = brute_force(words, least)
        assert [tuple(r) for r in got[k]["runs"]] == want, text
        assert (got[k]["n_words"], got[k]["collapsed"]) == (len(words), collapse(words, want))


def test_empty_tables_and_repeated_rows(spark):
    schema = "doc_id string, text string"
    assert find_periodic_runs(spark.createDataFrame([], schema)).collect() == []
    rows = find_periodic_runs(spark.createDataFrame([(None, "to be " * 8)] * 3, schema)).collect()
    assert [(r["doc_id"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in rows] == [(None, "to be", [(0, 16, 2)])] * 3
