"""Tests that duplicate organization detection does not broadcast name trigrams."""

import hashlib

import pytest

from exemptlake.plans.catalog import QUERIES
from tests.support import get_physical_plan

NUM_DUPLICATES = 500


@pytest.fixture
def twins_dir(tables):
    """Write synthetic pairs of organizations whose names differ only by a short suffix."""
    names = [
        hashlib.sha1(str(pair_id).encode()).hexdigest()
        for pair_id in range(NUM_DUPLICATES)
    ]
    return tables(
        organizations=[
            {
                "ein": f"{pair_id:08}{variant}",
                "name": name + suffix,
                "state": "IL",
                "city": "Peoria",
            }
            for pair_id, name in enumerate(names)
            for variant, suffix in enumerate(["", " Inc"])
        ]
    )


@pytest.fixture
def checkpoint_plans(spark, monkeypatch, setting):
    """Capture each checkpoint's plan, simulating a table that is small on disk but large in memory."""
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    setting("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return plans


def assert_trigrams_are_not_broadcast(plans):
    trigram_plans = [plan for plan in plans if "hashes" in plan]
    assert trigram_plans
    for plan in trigram_plans:
        assert "BroadcastExchange" not in plan, plan


def test_finds_duplicate_clusters_without_broadcasting_trigrams(
    spark, twins_dir, checkpoint_plans
):
    clusters_df = QUERIES["duplicate_clusters"](spark, twins_dir)
    assert sorted(clusters_df.collect()) == [
        (f"{pair_id:08}{variant}", f"{pair_id:08}0", f"{pair_id:08}0", 2)
        for pair_id in range(NUM_DUPLICATES)
        for variant in (0, 1)
    ]
    assert_trigrams_are_not_broadcast(
        [*checkpoint_plans, get_physical_plan(clusters_df)]
    )


def test_finds_duplicate_pairs_without_broadcasting_trigrams(
    spark, twins_dir, checkpoint_plans
):
    pairs_df = QUERIES["duplicate_organizations"](spark, twins_dir)
    actual = sorted((pair.ein_a, pair.ein_b) for pair in pairs_df.collect())
    assert actual == [
        (f"{pair_id:08}0", f"{pair_id:08}1") for pair_id in range(NUM_DUPLICATES)
    ]
    assert_trigrams_are_not_broadcast([*checkpoint_plans, get_physical_plan(pairs_df)])
