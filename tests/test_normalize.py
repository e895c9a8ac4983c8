import json


from moodmill.operators import normalize as N

# Made-up status lines for the tests; ids, names and places are invented.
BASE = {"created_at": "Mon May 06 20:01:29 +0000 2019", "id": 11, "text": "short", "lang": "en",
        "entities": {"hashtags": [{"text": "Short"}]}}


def _lines(spark, values):
    rows = [(i, None, 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id long, landed_at timestamp, author_id long, value string")


def _status(**extra):
    s = dict(BASE)
    s.update(extra)
    return json.dumps(s)


def test_rejects_and_blank_lines(spark):
    values = ["{bad", json.dumps({"delete": {"status": {"id": 1}}}), "", "  ", "\r\n", _status()]
    lines = _lines(spark, values)
    rejects = {r.msg_id: r.reason for r in N.status_rejects(lines).collect()}
    assert rejects == {0: "malformed", 1: "missing_created_at"}
    posts = N.flatten_status_lines(lines).collect()
    assert [p.msg_id for p in posts] == [5]


def test_extended_branch_gives_text_and_hashtags(spark):
    ext = {"full_text": "the long text", "entities": {"hashtags": [{"text": "A"}, {"text": "a"}, {"text": "A"}]}}
    p = N.flatten_status_lines(_lines(spark, [_status(extended_tweet=ext)])).first()
    assert p.text == "the long text" and p.hashtags == ["A", "a", "A"]
    q = N.flatten_status_lines(_lines(spark, [_status(extended_tweet=None)])).first()
    assert q.text == "short" and q.hashtags == ["Short"]


def test_place_and_centroid(spark):
    ring = [[-94, 44], [-94, 46], [-92, 46], [-92, 44]]
    place = lambda kind, r: {"full_name": "Lakeside, MN", "country": "United States",
                             "bounding_box": {"type": kind, "coordinates": [r]}}
    values = [_status(place=None), _status(place=place("Polygon", ring)),
              _status(place=place("Polygon", ring + [[-94, 44]])), _status(place=place("Point", ring)),
              _status(place=place("Polygon", [])), json.dumps({k: v for k, v in BASE.items()})]
    rows = {r.msg_id: r for r in N.flatten_status_lines(_lines(spark, values)).collect()}
    assert rows[0].place_name is None and rows[0].lon is None
    assert rows[1].place_name == "Lakeside, MN, United States" and (rows[1].lon, rows[1].lat) == (-93.0, 45.0)
    assert (round(rows[2].lon, 6), round(rows[2].lat, 6)) == (-93.2, 44.8)
    assert (rows[3].lon, rows[3].lat) == (-94.0, 44.0)
    assert rows[4].lon is None and rows[4].lat is None
    assert rows[5].lang == "en" and rows[5].hashtags == ["Short"]


def test_missing_fields_are_null(spark):
    s = json.dumps({"created_at": "junk"})
    p = N.flatten_status_lines(_lines(spark, [s])).first()
    assert p.event_time is None and p.post_id is None and p.lang is None and p.hashtags == []


def test_encode_decode_round_trip(spark):
    posts = N.flatten_status_lines(_lines(spark, [_status(), _status(place=None, text=None)]))
    encoded = N.encode_post(posts)
    assert '"place_name":null' in encoded.first().value
    back = N.decode_post(encoded).collect()
    want = posts.select(*[f.name for f in N.FLAT_POST_SCHEMA.fields]).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in want]
    bad = N.decode_post(spark.createDataFrame([("nope",)], "value string")).first()
    assert all(v is None for v in bad)
