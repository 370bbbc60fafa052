"""A log applied to the whole table equals the same log applied one change at a time."""

import random

import pytest

from meterbill.operators.link_log import replay_link_changes
from meterbill.plans.jobs import link_change_job
from meterbill.sources.sinks import read_runs

LINKS = "link_id long, server_id long, cloud_user_id long"
CHANGES = "link_id long, at long, change string, wanted_user_id long"


def one_at_a_time(links, changes):
    user, server = {link: u for link, _, u in links}, {link: s for link, s, _ in links}
    out = {link: (None, None, None) for link in user}
    for link, _, change, wanted in sorted(changes, key=lambda c: c[1]):
        if change == "delete":
            user[link], outcome = None, "applied"
        else:
            free = wanted is not None and not any(user[o] == wanted and server[o] == server[link] for o in user if o != link)
            outcome = "applied" if free else "rejected"
            user[link] = wanted if free else user[link]
        out[link] = (change, wanted, outcome)
    return sorted((link, server[link], *out[link], user[link]) for link in user)


def replayed(spark, links, changes):
    done = replay_link_changes(spark.createDataFrame(links, LINKS), spark.createDataFrame(changes, CHANGES))
    return sorted(map(tuple, done.collect()))


@pytest.mark.parametrize("seed", range(4))
def test_random_logs(spark, seed):
    draw = random.Random(seed)
    links = [(k, k % 2, k // 2 if draw.random() < 0.95 else None) for k in range(120)]
    order = draw.sample(range(1000), 120)
    changes = [(k, order[k], *(("delete", None) if draw.random() < 0.15 else ("move", draw.choice([None, *range(70)] if seed % 2 else range(0, 70)))))
               for k in range(120) if draw.random() < 0.9]
    assert replayed(spark, links, changes) == one_at_a_time(links, changes)


def test_long_chain_passes_every_user_on(spark):
    links = [(k, 1, k) for k in range(100)]
    changes = [(0, 0, "delete", None)] + [(k, k, "move", k - 1) for k in range(1, 100)]
    done = replayed(spark, links, changes)
    assert done == one_at_a_time(links, changes)
    assert {row[4] for row in done} == {"applied"}


def test_no_links_and_no_changes(spark):
    assert replayed(spark, [], []) == []
    assert replayed(spark, [(1, 1, 5)], []) == [(1, 1, None, None, None, 5)]


def test_job_writes_links_and_rejections(spark, tmp_path):
    links = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, 1, 30)], LINKS)
    changes = spark.createDataFrame([(1, 1, "delete", None), (2, 2, "move", 10), (3, 3, "move", 10)], CHANGES)
    link_change_job(links, changes, str(tmp_path), "a")
    assert sorted((r.link_id, r.cloud_user_id) for r in read_runs(spark, f"{tmp_path}/links").collect()) == [(2, 10), (3, 30)]
    assert [r.link_id for r in read_runs(spark, f"{tmp_path}/rejected").collect()] == [3]
