"""Exact results when one key holds a large share of the rows."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from moodmill.operators import feed, normalize, posts as posts_ops


def _feed(spark):
    # Made-up landed lines: author 1 posts a third of all lines, status 100 is
    # delivered 300 times, and the rest are distinct statuses.
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows, msg = [], 0
    for i in range(900):
        author = 1 if i % 3 == 0 else 2 + i % 50
        status = 100 if i < 300 else 1000 + i
        created = base + dt.timedelta(minutes=i % 120)
        tags = [{"text": "Hot"}, {"text": "hot"}] if i % 2 == 0 else [{"text": f"tag{i % 7}"}]
        value = json.dumps({"created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"), "id": status,
                            "text": f"post {i}", "lang": "en", "entities": {"hashtags": tags}})
        rows.append((msg, base + dt.timedelta(seconds=30 * i), author, value))
        msg += 1
    return spark.createDataFrame(rows, "msg_id long, landed_at timestamp, author_id long, value string"), rows


def test_merge_and_authors_with_hot_keys(spark):
    lines, rows = _feed(spark)
    flat = normalize.flatten_status_lines(lines.repartition(6), extra=["landed_at", "author_id"])
    merged = posts_ops.merge_posts(flat, carry=["author_id"]).cache()
    assert merged.count() == 1 + 600
    hot = merged.where(F.col("post_id") == 100).first()
    assert hot.deliveries == 300 and hot.first_msg_id == 0
    want = Counter()
    seen = set()
    for msg_id, _, author, value in rows:
        status = json.loads(value)["id"]
        if status not in seen:
            seen.add(status)
            want[author] += 1
    got = {r.author_id: r.posts for r in feed.top_authors(merged, 100).collect()}
    assert got == dict(want)


def test_hashtag_counts_with_a_campaign_tag(spark):
    lines, rows = _feed(spark)
    flat = normalize.flatten_status_lines(lines.repartition(6), extra=["landed_at", "author_id"])
    merged = posts_ops.merge_posts(flat).withColumn("label", F.lit(2))
    tagged = merged.select(F.explode(feed.lower_tags("hashtags")).alias("hashtag"), "label")
    got = {r.hashtag: r["count"] for r in tagged.groupBy("hashtag").count().collect()}
    want = Counter()
    seen = set()
    for _, _, _, value in rows:
        s = json.loads(value)
        if s["id"] in seen:
            continue
        seen.add(s["id"])
        for t in {h["text"].lower() for h in s["entities"]["hashtags"]}:
            want[t] += 1
    assert got == dict(want)
