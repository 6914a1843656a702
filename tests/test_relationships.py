"""Test that foreign keys are validated in a single aggregation, regardless of key skew."""

from tests.support import get_executed_plan, make_df, collect_sorted_rows
from tillhouse.quality.rules import find_orphan_keys


def test_find_orphan_keys_uses_one_shuffle_without_sort_or_join(spark, spread_out):
    child_df = make_df(
        spark, "key string", [("hot",)] * 1000 + [("lost",)] * 3 + [("Hot",), (None,)]
    )
    parent_df = make_df(spark, "key string", [("hot",), ("hot",), ("unused",), (None,)])
    orphans_df = find_orphan_keys(child_df, parent_df, "key")
    assert collect_sorted_rows(orphans_df) == [("Hot", 1), ("lost", 3)]
    plan = get_executed_plan(orphans_df)
    assert plan.count("Exchange") == 1 and "Sort" not in plan and "Join" not in plan
