import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from moodmill.operators import normalize
from moodmill.sources.corpus import read_labeled_csv, write_labeled_csv
from moodmill.sources.sessions import (read_cities, read_session_output, session_layout, write_diagnostics,
                                       write_scored)
from moodmill.sources.status import read_post_stream, read_status_lines
from moodmill.streaming.common import await_batches


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="moodmill-src-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


# Made-up landed lines: two statuses, keep-alives and a cut-off object.
LINES = [json.dumps({"created_at": "Mon May 06 20:01:29 +0000 2019", "id": 1, "text": "good day"}),
         "", "   ", json.dumps({"created_at": "Mon May 06 20:02:00 +0000 2019", "id": 2, "text": "bad day"}),
         '{"created_at": "Mon May 06']


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_read_status_lines_skips_keep_alives(spark, scratch):
    _write_lines(os.path.join(scratch, "in"), "a.jsonl", LINES)
    lines = read_status_lines(spark, os.path.join(scratch, "in"))
    assert lines.count() == 3
    parsed = normalize.decode_post(lines)
    assert parsed.where(F.col("text").isNotNull()).count() == 2


def test_text_stream_source(spark, scratch):
    _write_lines(os.path.join(scratch, "stream"), "a.jsonl", LINES)
    stream = read_post_stream(spark, "text", path=os.path.join(scratch, "stream"))
    posts = normalize.decode_post(stream.where(F.length(F.trim("value")) > 0))
    query = (posts.writeStream.format("memory").queryName("moodmill_text_stream")
             .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    await_batches(query)
    got = spark.sql("SELECT text FROM moodmill_text_stream WHERE text IS NOT NULL").collect()
    assert sorted(r.text for r in got) == ["bad day", "good day"]


def test_session_sinks_overwrite_their_batch(spark, scratch):
    root = os.path.join(scratch, "session")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "text string, n int")
    write_scored(rows, root, "20260301-000000", 0)
    write_scored(rows, root, "20260301-000000", 0)  # a replayed batch
    write_scored(rows.limit(1), root, "20260301-000000", 1)
    out = read_session_output(spark, root, "20260301-000000")
    assert out.count() == 3 and dict(out.dtypes)["batch_id"] == "bigint"
    write_diagnostics(spark.createDataFrame([(None, 0)], "created_at_unix long, count long"), root, "s", 0)
    assert os.path.isdir(session_layout(root)["batches"])


def test_read_cities_from_text(spark, scratch):
    # made-up city list with stray white space, a blank line and a repeat
    _write_lines(os.path.join(scratch, "cities"), "cities.txt", [" Lakeside ", "Lakeside", "", "lakeside", "Hill Town"])
    got = sorted(r.city for r in read_cities(spark, os.path.join(scratch, "cities")).collect())
    assert got == ["Hill Town", "Lakeside", "lakeside"]


def test_large_corpus_files_without_line_breaks_are_split(spark):
    from moodmill.session import work_dir
    path = work_dir(spark, "test-csv") + "/corpus"
    rows = spark.range(20_000).selectExpr("4 label", "id", "'d' date", "'q' query", "'u' user", "concat('say \"hi\", ', id) text")
    write_labeled_csv(rows.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        whole, split = (read_labeled_csv(spark, path, line_breaks) for line_breaks in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        assert split.exceptAll(whole).isEmpty() and split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
