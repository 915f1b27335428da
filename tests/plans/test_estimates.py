"""Tests that sketch-based estimates match exact results within their stated error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest

from leadloom.plans.audiences import sketches
from leadloom.sources.warehouse import Warehouse
from tests.support import day, make_ga4_record, select, write_warehouse


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a warehouse with too many distinct users for any sketch to be exact, plus a few heavy hitters."""
    rng = random.Random(0)
    users = [f"u{rng.randrange(90_000)}" for _ in range(60_000)] + ["guest"] * 30_000
    users += [f"regular{n}" for n in range(50, 300, 10) for _ in range(n)] + [
        "",
        None,
    ] * 500
    rows = [
        {
            "folder_account": rng.choice("aab"),
            "load_date": day(rng.randint(1, 3)),
            **make_ga4_record(user, str(day(rng.randint(1, 45))), rng.choice("xxxyz")),
            "sessions": rng.randint(-1, 500),
        }
        for user in rng.sample(users, len(users))
    ]
    return write_warehouse(tmp_path_factory.mktemp("crowded"), ga4_sessions=rows)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_known_users(data_dir, columns):
    sql = f"SELECT analytics_user_id, {columns} FROM feed_rows WHERE analytics_user_id <> ''"
    return select(data_dir, sql)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_campaign_reach(spark, data_dir):
    users_by_campaign = defaultdict(list)
    for user, campaign in query_known_users(data_dir, "campaign_name"):
        users_by_campaign[campaign].append(user)
    expected = {
        name: (len(users), approx_count(len(set(users))))
        for name, users in users_by_campaign.items()
        if name
    }
    result = sketches.approx_campaign_reach(spark, data_dir).collect()
    assert {name: (row_count, reach) for name, row_count, reach in result} == expected


def test_reach_sketches_can_be_recomputed_and_merged_across_dates(
    spark, crowded_dir, tmp_path
):
    sessions_df = Warehouse(spark, crowded_dir).sessions()
    reach_sketches = sketches.ReachSketches(spark, str(tmp_path))
    reach_sketches.summarize(sessions_df, [day(1), day(2)])
    reach_sketches.summarize(sessions_df, [day(2), day(3)])
    rows = query_known_users(crowded_dir, "campaign_name, load_date")
    users = [
        user
        for user, campaign, load_date in rows
        if campaign == "x" and load_date != day(1)
    ]
    result = (
        reach_sketches.reach([day(2), day(3)]).filter("campaign_name = 'x'").first()
    )
    assert (result.feed_rows, result.reach) == (
        len(users),
        approx_count(len(set(users))),
    )


def test_rolling_active_users(spark, data_dir):
    daily_users = defaultdict(set)
    for user, account, visit_date in query_known_users(data_dir, "folder_account, day"):
        if visit_date:
            daily_users[account, visit_date].add(user)

    def count_active_users(account, end_date, window_days):
        window_keys = [
            key
            for key in daily_users
            if key[0] == account and 0 <= (end_date - key[1]).days < window_days
        ]
        return approx_count(
            len(set().union(*(daily_users[key] for key in window_keys)))
        )

    result = sketches.approx_rolling_active_users(spark, data_dir).collect()
    expected = {
        key: (count_active_users(*key, 7), count_active_users(*key, 28))
        for key in daily_users
    }
    assert {row[:2]: row[2:] for row in result} == expected


def test_engagement_quantiles(spark, data_dir):
    session_totals = defaultdict(Counter)
    for user, account, session_count in query_known_users(
        data_dir, "folder_account, sessions"
    ):
        session_totals[account][user] += session_count or 0
    result = sketches.approx_engagement_quantiles(spark, data_dir).collect()
    assert {row.folder_account for row in result} == set(session_totals)
    for account, user_count, max_sessions, *estimates in result:
        sorted_totals = sorted(session_totals[account].values())
        assert (user_count, max_sessions) == (len(sorted_totals), sorted_totals[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * user_count)
            max_rank = math.ceil((quantile + 0.005) * user_count)
            assert estimate in sorted_totals[max(min_rank - 1, 0) : max_rank]


def test_heavy_user_ids(spark, data_dir):
    row_counts = Counter(
        (feed, user) for user, feed in query_known_users(data_dir, "source_system")
    )
    feed_totals = Counter(feed for feed, _ in row_counts.elements())
    result = sketches.approx_heavy_user_ids(spark, data_dir).collect()
    heavy_hitters = {
        key for key, count in row_counts.items() if count >= 0.002 * feed_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in result}
    for feed, user, estimate, total in result:
        assert total == feed_totals[feed]
        assert (
            row_counts[feed, user]
            >= 0.001 * total
            >= abs(estimate - row_counts[feed, user])
        )
