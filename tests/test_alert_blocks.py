"""Alert windows are cut out of blocks, so an action is not shuffled once for each window."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopstream.operators import alerts


@pytest.fixture(scope="module")
def actions():
    # Made-up actions of two devices over an hour.
    rng = random.Random(3)
    return [(i, rng.choice("xy"), rng.choice(["a", "b", "c", None]), rng.choice(["coupon", "addCart", "clickItem", None]),
             rng.choice(["1", "2", None]), 1_709_287_200_000 + rng.randrange(3_600_000)) for i in range(60)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "post_id long, mid string, uid string, evid string, itemid string, ts long")


def test_an_action_goes_to_two_blocks_at_most(spark, actions):
    blocks = alerts.device_blocks(_frame(spark, actions), F.timestamp_millis("ts"), 300, 10)
    held = blocks.select(F.explode("acts.post_id").alias("post_id")).groupBy("post_id").count().collect()
    assert len(held) == len(actions) and max(r["count"] for r in held) <= 2


@pytest.mark.parametrize("size, slide", [(300, 10), (300, 70), (5, 5), (20, 60)])
def test_windows_hold_what_a_plain_scan_finds(spark, actions, size, slide):
    want = defaultdict(list)
    for post, mid, uid, evid, item, ts in actions:
        start = ts // (slide * 1000) * slide * 1000
        while start > ts - size * 1000:
            want[start, mid].append((ts, post, evid, uid, item))
            start -= slide * 1000
    got = alerts.device_activity(_frame(spark, actions), size, slide).withColumn("at", F.unix_millis("window_start")).collect()
    assert len(got) == len(want)
    for r in got:
        acts = sorted(want[r.at, r.mid], key=lambda a: a[:2])
        claims = [a for a in acts if a[2] == "coupon"]
        assert r.events == [a[2] for a in acts if a[2]] and r.clicked == any(a[2] == "clickItem" for a in acts)
        assert r.uids == sorted({a[3] for a in claims if a[3]}) and r.item_ids == sorted({a[4] for a in claims if a[4]})
