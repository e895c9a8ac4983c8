import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodmill.operators import normalize, posts as posts_ops
from moodmill.operators.feed import lower_tags
from moodmill.plans import feed_jobs, session_jobs, stream_jobs
from moodmill.sources.status import read_status_stream
from moodmill.streaming import ingest, windows
from moodmill.streaming.common import await_batches


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="moodmill-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def _land(spark, src, folder, parts):
    """Land the table as ``parts`` files in msg_id order, one per future batch."""
    lines = spark.read.parquet(src).withColumn("_part", F.ntile(parts).over(
        Window.orderBy("msg_id")))
    files = []
    for p in range(1, parts + 1):
        out = os.path.join(folder, f"part-{p:03d}")
        lines.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        files.append(out)
    return files


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_restart_and_replay(spark, sf0001, scratch):
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _land(spark, os.path.join(sf0001, "status_lines.parquet"), staged, 4)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def move(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(parts[i], f), os.path.join(landing, f"{i}-{f}"))

    def run():
        stream = read_status_stream(spark, landing, max_files_per_trigger=1)
        await_batches(ingest.start_ingest(stream, sink, ckpt))

    move(0); move(1)
    run()
    # stop, land more, restart from the checkpoint
    move(2); move(3)
    run()
    # replay the last batch: drop its commit so the restart runs it again
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    want = normalize.flatten_status_lines(spark.read.parquet(os.path.join(sf0001, "status_lines.parquet")))
    assert _rows(ingest.read_ingested(spark, sink, "posts")) == _rows(want)
    got_rejects = ingest.read_ingested(spark, sink, "rejects")
    want_rejects = normalize.status_rejects(spark.read.parquet(os.path.join(sf0001, "status_lines.parquet")))
    assert _rows(got_rejects) == _rows(want_rejects)
    assert spark.read.parquet(os.path.join(sink, "posts")).select("batch_id").distinct().count() == 4


def test_incremental_merge_equals_one_pass(spark, sf0001, scratch):
    flat = feed_jobs.flat_posts(spark, sf0001, extra=["landed_at"])
    one_pass = posts_ops.merge_posts(flat).select(*posts_ops.MERGED_COLUMNS)
    table = os.path.join(scratch, "posts")
    batches = flat.withColumn("_b", F.ntile(3).over(
        Window.orderBy("landed_at", "msg_id"))).cache()
    for b in (1, 2, 3):
        posts_ops.merge_into(table, batches.where(F.col("_b") == b).drop("_b"), F.lit(b))
    # merging a batch again, and all of them again, changes nothing
    posts_ops.merge_into(table, batches.where(F.col("_b") == 2).drop("_b"), F.lit(2))
    for b in (1, 2, 3):
        posts_ops.merge_into(table, batches.where(F.col("_b") == b).drop("_b"), F.lit(b))
    assert _rows(posts_ops.read_posts_table(spark, table)) == _rows(one_pass)


def _status(post_id, created_at, country='"Norland"'):
    """A status line made up for the test."""
    return (f'{{"id": {post_id}, "created_at": "{created_at}", "text": "hi", "lang": "en", '
            f'"place": {{"full_name": "Redfern, NY", "country": {country}}}}}')


def test_redelivery_dated_another_day_is_one_post(spark, scratch):
    lines = spark.createDataFrame(
        [(1, _status(7, "Mon Mar 02 10:00:00 +0000 2020")), (2, _status(7, "Tue Mar 03 10:00:00 +0000 2020"))],
        "msg_id long, value string").withColumn("landed_at", F.timestamp_seconds(F.col("msg_id") * 86_400))
    table = os.path.join(scratch, "posts")
    flat = normalize.flatten_status_lines(lines, extra=["landed_at"])
    for b in (2, 1, 2):
        posts_ops.merge_into(table, flat.where(F.col("msg_id") == b), F.lit(b))
    row, = posts_ops.read_posts_table(spark, table).collect()
    assert (row.first_msg_id, row.deliveries, row.event_time.day) == (1, 2, 2)


def test_city_is_known_without_a_country(spark):
    from moodmill.operators.filters import match_cities
    lines = spark.createDataFrame([(1, _status(7, "Mon Mar 02 10:00:00 +0000 2020", "null"))], "msg_id long, value string")
    posts = normalize.flatten_status_lines(lines, extra=["place_full_name"])
    cities = spark.createDataFrame([("redfern",)], "city string")
    assert [(r.city, r.place_name) for r in match_cities(posts, cities, "place_full_name").collect()] == [("redfern", None)]


def test_reports_shuffle_only_their_columns(spark, sf0001):
    plan = feed_jobs.late_arrival_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    above_the_parse = plan[:plan.index("from_json")].rsplit("\n", 1)[0]
    assert not any(name in above_the_parse for name in ("hashtags", "full_text", "lon", "coordinates"))


def test_posts_of_a_subject(spark, sf0001):
    chosen = session_jobs.subject_filter(spark, sf0001)
    assert chosen.count() > 0 and chosen.select("subject").distinct().count() == 1
    every = session_jobs.subject_filter(spark, sf0001, subjects=("All",))
    assert every.count() == spark.read.parquet(os.path.join(sf0001, "session_posts.parquet")).count()


def test_trending_never_exceeds_exact_counts(spark, sf001):
    got = stream_jobs.stream_trending_hashtags(spark, sf001)
    merged = feed_jobs.merged_posts(spark, sf001).where(F.col("event_time").isNotNull())
    exact = (merged.select(F.date_trunc("hour", "event_time").alias("window_start"),
                           F.explode(lower_tags("hashtags")).alias("hashtag"))
             .groupBy("window_start", "hashtag").agg(F.count("*").alias("exact")))
    joined = got.join(exact, ["window_start", "hashtag"], "left")
    assert joined.where(F.col("exact").isNull() | (F.col("posts") > F.col("exact"))).count() == 0
    assert got.select("window_start", "hashtag").distinct().count() == got.count()
    # at most a few late posts are missing
    missing = exact.join(got, ["window_start", "hashtag"], "left_anti").count()
    assert missing <= 0.05 * exact.count()


def test_live_summary_bounded_by_batch_counts(spark, sf001):
    got = stream_jobs.live_summary(spark, sf001)
    from moodmill.operators import reports
    posts = reports.with_event_time(reports.stored_posts(spark.read.parquet(os.path.join(sf001, "session_posts.parquet"))))
    exact = (posts.where(F.col("event_time").isNotNull())
             .groupBy("session_id", F.window("event_time", "1 minute").start.alias("window_start"))
             .agg(F.count("*").alias("exact")))
    joined = got.join(exact, ["session_id", "window_start"], "left")
    assert joined.where(F.col("exact").isNull() | (F.col("posts") > F.col("exact"))).count() == 0
    assert joined.where(F.col("posts") < F.col("exact")).count() <= 0.05 * exact.count()


def test_attenuation_laws(spark, sf001):
    flat = feed_jobs.flat_posts(spark, sf001)
    from moodmill.operators.filters import attenuate
    ids = lambda x: {r.post_id for r in attenuate(flat, x).select("post_id").distinct().collect()}
    k2, k3 = ids(2), ids(3)
    assert k3 <= k2
    assert attenuate(flat, 0).count() == flat.count()
    total = flat.where("post_id IS NOT NULL").select("post_id").distinct().count()
    assert abs(len(k2) / total - 0.25) < 0.05
    with pytest.raises(ValueError):
        attenuate(flat, 16)


def test_keyword_and_geotag_filters(spark, sf001):
    lower = session_jobs.keyword_search(spark, sf001, keyword="delay").count()
    upper = session_jobs.keyword_search(spark, sf001, keyword="DeLaY").count()
    assert lower == upper > 0
    total = spark.read.parquet(os.path.join(sf001, "session_posts.parquet")).count()
    assert session_jobs.keyword_search(spark, sf001, keyword="").count() == total
    assert session_jobs.geotag_filter(spark, sf001, places=("All",)).count() == total
    assert session_jobs.geotag_filter(spark, sf001, places=()).count() == 0


def test_monitored_cities_do_not_duplicate(spark, sf001):
    got = session_jobs.posts_in_monitored_cities(spark, sf001)
    posts = spark.read.parquet(os.path.join(sf001, "session_posts.parquet"))
    assert got.count() <= posts.count()
    cities = {r.city.lower() for r in session_jobs.read_cities(spark, sf001).collect()}
    assert all(r.city.lower() in cities for r in got.select("city").collect())


def test_classifier_restart_keeps_session_and_writes_once(spark, sf0001, scratch):
    from moodmill.operators import models
    from moodmill.plans import model_jobs
    from moodmill.streaming import classify
    from moodmill.streaming.common import durable_session_id

    model = models.fit_recipe(models.naive_bayes_recipe(min_df=1), model_jobs.training_rows(spark, sf0001))
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _land(spark, os.path.join(sf0001, "status_lines.parquet"), staged, 3)
    root, ckpt = os.path.join(scratch, "session"), os.path.join(scratch, "session-ckpt")

    def move(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(parts[i], f), os.path.join(landing, f"{i}-{f}"))

    def run():
        sid = durable_session_id(spark, ckpt)
        posts = normalize.flatten_status_lines(read_status_stream(spark, landing, max_files_per_trigger=1))
        await_batches(classify.start_classifier(posts, model, root, sid, ckpt))
        return sid

    move(0)
    first = run()
    move(1); move(2)
    assert run() == first
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    assert run() == first
    out = spark.read.parquet(os.path.join(root, "posts"))
    flat = normalize.flatten_status_lines(spark.read.parquet(os.path.join(sf0001, "status_lines.parquet")))
    assert out.count() == flat.count() == out.select("msg_id").distinct().count()
    diag = spark.read.parquet(os.path.join(root, "batches"))
    assert diag.count() == 3 and diag.select("batch_id").distinct().count() == 3
    assert diag.where(F.col("latency").isNotNull() & F.col("created_at_unix").isNull()).count() == 0


def test_live_summary_with_a_processing_time_trigger(spark, sf0001, scratch):
    from moodmill.plans.stream_jobs import table_stream
    posts = table_stream(spark, sf0001, "session_posts")
    sink, ckpt = os.path.join(scratch, "summary"), os.path.join(scratch, "ckpt")
    query = windows.start_live_summary(posts, sink, ckpt, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = _rows(windows.read_live_summary(spark, sink))
    again = _rows(stream_jobs.live_summary(spark, sf0001))
    assert got == again and len(got) > 0


def test_live_summary_compaction(spark, sf0001, scratch):
    from moodmill.plans.stream_jobs import table_stream
    sink, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    await_batches(windows.start_live_summary(table_stream(spark, sf0001, "session_posts"), sink, ckpt,
                                             trigger={"availableNow": True}))
    compacted = windows.compact_live_summary(spark, sink, os.path.join(scratch, "compacted"))
    assert _rows(compacted) == _rows(windows.read_live_summary(spark, sink))
    assert compacted.select("session_id", "window_start").distinct().count() == compacted.count()
