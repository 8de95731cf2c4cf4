import datetime as dt
import random

from parcelframe.llm import url_lists

DAY = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]


def test_captures_follow_the_lists_of_their_day(spark):
    rng = random.Random(5)
    hosts = ["a.example.com", "example.com", "b.a.example.com", "ample.com", "x.org"]
    changes = [(rng.choice(["ads", "spam"]), rng.choice(["example.com", "a.example.com", "x.org/bad", "com"]), rng.choice(DAY), rng.random() < .6)
               for _ in range(60)]
    captures = [(i, f"HTTP://u@{rng.choice(hosts)}:80{rng.choice(['/', '/bad/1', '', '?q'])}", rng.choice(DAY)) for i in range(300)]
    got = url_lists.evaluate(spark.createDataFrame(captures, "id long, url string, fetched_at timestamp"),
                             spark.createDataFrame(changes, "list string, pattern string, changed_at timestamp, listed boolean")).collect()
    assert len(got) == 300
    for r in got:
        name, path = r.url.split("@")[1].split(":80")
        want = set()
        for which, pattern in {c[:2] for c in changes}:
            domain, _, below = pattern.partition("/")
            past = [(at, listed) for l, p, at, listed in changes if (l, p) == (which, pattern) and at <= r.fetched_at]
            if past and (name == domain or name.endswith("." + domain)) and path.startswith("/" + below if below else ""):
                if all(listed for at, listed in past if at == max(past)[0]):
                    want.add(which)
        assert (r.lists, r.blocked) == (sorted(want), bool(want)), r


def test_odd_captures_and_no_lists(spark):
    odd = [(1, None, DAY[0], "x"), (2, "no url", DAY[0], "x"), (3, "http://a.b./", None, "x"), (4, "http://a.b./", DAY[3], "x"), (4, "http://a.b./", DAY[3], "x")]
    captures = spark.createDataFrame(odd, "id long, url string, fetched_at timestamp, lists string")
    changes = spark.createDataFrame([("l", "A.b", DAY[1], True), (None, "a.b", DAY[0], True), ("l", None, DAY[0], True)],
                                    "list string, pattern string, changed_at timestamp, listed boolean")
    assert sorted((r.id, r.blocked) for r in url_lists.evaluate(captures, changes).collect()) == [(1, False), (2, False), (3, False), (4, True), (4, True)]
    assert {r.blocked for r in url_lists.evaluate(captures, changes.where("false")).collect()} == {False}
    assert url_lists.evaluate(captures.where("false"), changes).collect() == []
