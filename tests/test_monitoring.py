"""Live view of one city, alerts, outages, threshold tuning and relayed posts, against plain Python versions."""

import datetime as dt
import json
import math
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from moodmill.operators import evaluation, feed, posts as posts_ops
from moodmill.operators.filters import attenuate
from moodmill.operators.models import score, unigram_lr, fit_recipe
from moodmill.operators.normalize import flatten_status_lines
from moodmill.session import work_dir
from moodmill.sources.status import read_post_lines, read_status_stream, write_post_lines
from moodmill.streaming import monitor, windows
from moodmill.streaming.common import await_batches

START = dt.datetime(2026, 3, 1, 12)


def made_up_lines(spark, n=600):
    """Landed lines made up for the test; each status is delivered one to three times."""
    rng = random.Random(4)
    rows = []
    for k in range(n):
        status = rng.randint(1, n // 2)
        own = random.Random(status)
        created = START + dt.timedelta(seconds=20 * status)
        value = {"id": status, "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"),
                 "text": own.choice(["great happy day", "awful sad day", "day"]),
                 "place": {"full_name": own.choice(["Redfern, NY", "redfern , NY", "Oakton, MN"]), "country": "Norland"}}
        rows.append((k, created + dt.timedelta(seconds=k), status, json.dumps(value)))
    return spark.createDataFrame(rows, "msg_id long, landed_at timestamp, author_id long, value string")


@pytest.fixture(scope="module")
def model(spark):
    texts = [("great happy day", 1), ("happy great", 1), ("awful sad day", 0), ("sad awful", 0)] * 5
    return fit_recipe(unigram_lr(reg=0.001), spark.createDataFrame(texts, "text string, target int"))


def test_city_counts_survive_restart_and_replay(spark, model):
    root = work_dir(spark, "test-monitor")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/minutes", f"{root}/checkpoint"
    lines = made_up_lines(spark)
    os.makedirs(landing)

    def run(part):
        lines.where(F.col("msg_id") % 3 == part).coalesce(1).write.parquet(f"{root}/part-{part}")
        for name in os.listdir(f"{root}/part-{part}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{root}/part-{part}/{name}", f"{landing}/{part}-{name}")
        stream = flatten_status_lines(read_status_stream(spark, landing), extra=["place_full_name"])
        counts = monitor.city_minutes(stream, model, "Redfern", 1)
        await_batches(windows.start_update_log(counts, sink, checkpoint, {"availableNow": True}))
        return sorted(windows.latest_windows(spark.read.parquet(sink), ["window_start"]).collect())

    def undo_last_commit():
        done = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
        for name in (f"{done}", f".{done}.crc"):
            if os.path.exists(f"{checkpoint}/commits/{name}"):
                os.remove(f"{checkpoint}/commits/{name}")

    run(0)
    run(1)
    got = run(2)
    undo_last_commit()
    stream = flatten_status_lines(read_status_stream(spark, landing), extra=["place_full_name"])
    await_batches(windows.start_update_log(monitor.city_minutes(stream, model, "Redfern", 1), sink, checkpoint,
                                           {"availableNow": True}))
    assert sorted(windows.latest_windows(spark.read.parquet(sink), ["window_start"]).collect()) == got

    flat = flatten_status_lines(lines, extra=["landed_at", "place_full_name"])
    merged = posts_ops.merge_posts(flat, columns=["event_time", "text", "place_full_name"])
    kept = attenuate(merged, 1).where(F.lower("place_full_name").startswith("redfern"))
    want: dict = {}
    for row in score(model, kept).collect():
        counts = want.setdefault(row["event_time"].replace(second=0), [0, 0, 0, 0])
        counts[0] += 1
        counts[1 + (row["p_positive"] > 0.33) + (row["p_positive"] > 0.66)] += 1
    assert got == sorted((minute, *counts) for minute, counts in want.items()) and len(got) > 10


def test_surge_score(spark):
    def posts(tag, hour, negative, others):
        return [(tag, START + dt.timedelta(hours=hour), 0)] * negative + [(tag, START + dt.timedelta(hours=hour), 2)] * others

    rows = posts("a", 0, 99, 0) + posts("a", 1, 5, 40) + posts("a", 24, 15, 40) + posts("a", 25, 6, 4) + posts("b", 3, 1, 1)
    found = feed.sentiment_surges(spark.createDataFrame(rows, "hashtag string, event_time timestamp, label int"))
    got = {(r["hashtag"], (r["hour"] - START).total_seconds() / 3600): r for r in found.collect()}
    last = got["a", 25]
    assert (last["base_posts"], last["base_negative"], round(last["score"], 4), last["alert"]) == (100, 20, 2.8388, False)
    assert (got["a", 24]["base_posts"], got["a", 24]["alert"]) == (144, False)
    assert (got["b", 3]["base_posts"], got["b", 3]["score"], got["b", 3]["alert"]) == (0, None, False)


@pytest.mark.parametrize("at_once", [3, 10_000])
def test_outages_match_a_sorted_list(spark, monkeypatch, at_once):
    monkeypatch.setattr(feed, "PERIODS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    micros, at = [], -5_000_000_000
    for _ in range(400):
        at += rng.choice([0, 1, 900_000_000, 1_000_000_000, 1_000_000_001, 20_000_000_000])
        micros.append(at)
    rng.shuffle(micros)
    lines = spark.createDataFrame([(m,) for m in micros] + [(None,)], "m long").select(F.timestamp_micros("m").alias("landed_at"))
    got = feed.feed_outages(lines).select(F.unix_micros("started_at"), F.unix_micros("ended_at"), "seconds").collect()
    times = sorted(set(micros))
    assert sorted(map(tuple, got)) == [(a, b, (b - a) / 1e6) for a, b in zip(times, times[1:]) if b - a > 1_000_000_000]
    assert feed.feed_outages(lines.limit(0)).collect() == []


def test_threshold_pairs_match_every_matrix(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 2), rng.choice([rng.random(), rng.randint(0, 100) / 100])) for _ in range(300)] + [(0, 0.0), (2, 1.0)]
    got = evaluation.threshold_pairs(spark.createDataFrame(rows, "t int, p double"), "t", "p").collect()
    assert len(got) == 4851
    for r in got:
        predicted = [0 if p <= r["neg_pct"] / 100 else 2 if p >= r["pos_pct"] / 100 else 1 for _, p in rows]
        for c, name in enumerate(("f1_negative", "f1_neutral", "f1_positive")):
            hit = sum(t == c == g for (t, _), g in zip(rows, predicted))
            every = sum(t == c for t, _ in rows) + predicted.count(c)
            assert math.isclose(r[name], 2 * hit / every if every else 0, abs_tol=1e-12)
    best = min(got, key=lambda r: (-r["mean_f1"], r["neg_pct"], r["pos_pct"]))
    assert [r for r in got if r["is_best"]] == [best]


def test_relayed_posts_come_back_unchanged(spark):
    texts = ['a "quoted" one', "line\nbreak\r\nand\rmore still", "emoji \U0001f642 é  ", "\\ back \t tab", "", None]
    rows = [(t, "now", ["A", "a", "A"] if k % 2 else [], None if k % 3 else "X, Y", 0.1 if k % 2 else None, 2.5)
            for k, t in enumerate(texts)] * 2
    posts = spark.createDataFrame(rows, "text string, created_at string, hashtags array<string>, place_name string, lon double, lat double")
    path = work_dir(spark, "test-relay") + "/lines"
    write_post_lines(posts, path)
    back = read_post_lines(spark, path)
    wanted = posts.withColumn("lon", F.col("lon").cast("float")).withColumn("lat", F.col("lat").cast("float"))
    assert sorted(map(tuple, back.select(posts.columns).collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)
    for row in back.collect():
        assert set(json.loads(row["value"])) == set(posts.columns) and "\n" not in row["value"]


def test_words_of_a_day_stand_out(spark):
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    rows = ([(days[0], ["late", "late", "bus"])] * 5 + [(days[0], None)] * 5
            + [(days[1], ["late"])] * 5 + [(days[1], ["rain", None])] * 2 + [(days[1], [])] * 83)
    got = feed.daily_terms(spark.createDataFrame(rows, "day date, words array<string>"), "words").collect()
    found = {(r["day"], r["term"]): (r["rank"], r["posts"], r["other_posts"], round(r["score"], 4)) for r in got}
    assert set(found) == {(days[0], "late"), (days[0], "bus")}
    assert found[days[0], "late"] == (2, 5, 5, 10.2165)
    alone = spark.createDataFrame(rows[:10], "day date, words array<string>")
    assert feed.daily_terms(alone, "words").collect() == []


def test_corrected_shares_are_the_nearest_possible(spark):
    rng = random.Random(3)

    def matrix(rows):
        return spark.createDataFrame([(i, j, n) for i, row in enumerate(rows) for j, n in enumerate(row)], "t int, p int, n long")

    names, rates = ["x", "y", "z"], [[8, 1, 1], [2, 6, 2], [1, 1, 8]]
    rows = [(47, 20, 33), (100, 0, 0), (0, 100, 0), (0, 0, 7)] + [tuple(rng.randint(0, 50) for _ in range(3)) for _ in range(30)]
    counts = spark.createDataFrame(rows, "a long, b long, c long")
    got = evaluation.correct_shares(counts, matrix(rates), ["a", "b", "c"], names).collect()
    assert tuple(got[0])[3:] == (50, 20, 30)
    grid = [(i / 100, j / 100, (100 - i - j) / 100) for i in range(101) for j in range(101 - i)]
    for row in got:
        seen = [n / sum(row[:3]) for n in row[:3]]

        def distance(shares):
            return sum((seen[j] - sum(s * rates[i][j] / 10 for i, s in enumerate(shares))) ** 2 for j in range(3))

        shares = [s / 100 for s in row[3:]]
        assert min(shares) >= 0 and abs(sum(shares) - 1) < 1e-5
        assert distance(shares) <= min(map(distance, grid)) + 1e-6
    for useless in ([[1, 1, 1], [2, 2, 2], [1, 0, 0]], [[0, 0, 0], [1, 2, 3], [3, 2, 1]]):
        assert evaluation.correct_shares(counts, matrix(useless), ["a", "b", "c"], names).first()["x"] is None
