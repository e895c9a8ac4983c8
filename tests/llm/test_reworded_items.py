"""Benchmark items with replaced words and very long ones, in texts made up for the tests."""

import random

from moodmill.llm.decontamination import find_benchmark_passages

WORDS = [a + b + c for a in "bdfgklmnprst" for b in ("a", "er", "in", "ond", "us") for c in ("", "le", "ro", "ti")]


def prose(rng, n):
    return [WORDS[min(int(rng.paretovariate(0.6)), len(WORDS)) - 1] for _ in range(n)]


def replaced(rng, words, share, by):
    out = list(words)
    for k in rng.sample(range(len(words)), int(share * len(words))):
        out[k] = by(k)
    return out


def test_reworded_and_long_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(8)
    items = [rng.choices(WORDS, k=rng.randint(20, 60)) for _ in range(40)]
    items += [[f"only{i}x{k}" for k in range(30)] for i in range(10)] + [rng.choices(WORDS, k=n) for n in (300, 600)]
    docs, wanted = [], set()
    for k, item in enumerate(items):
        for how, share in enumerate((0, 0.15, 0.3)):
            copy = replaced(rng, item, share, lambda _: rng.choice(WORDS))
            before = prose(rng, rng.randint(0, 200))
            docs.append((3 * k + how, " ".join(before + copy + prose(rng, 50))))
            wanted.add((3 * k + how, k))
    docs += [(1000 + k, " ".join(prose(rng, 400))) for k in range(100)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), benchmark)
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert got <= wanted
    for how in range(3):
        assert sum(doc % 3 == how for doc, _ in got) >= 0.9 * len(items)
    assert {(3 * k, k) for k in range(len(items))} <= got
