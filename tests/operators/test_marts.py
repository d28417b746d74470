"""Test that a mart filters its sources, joins them in order, and then projects or aggregates."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_rows, final_plan
from tierworks import ConfigError, GoldSpec, Join
from tierworks.columns import GOLD_PROCESSED_AT
from tierworks.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tierworks.operators.joins import has_nested_loop_join
from tierworks.operators.marts import build_mart, fill_missing_periods
from tierworks.runtime import materialize

BUYER_JOIN = Join("t1.buyer = t2.id", "left")


@pytest.fixture
def sources(frame):
    return {
        "sales": frame(
            "buyer int, item int, amount int, open boolean, _rescued_data string",
            (1, 7, 10, True, "kept"),
            (1, 8, 20, True, None),
            (2, 7, 30, True, None),
            (2, 7, 40, False, None),
        ),
        "buyers": frame(
            "id int, name string, open boolean, _rescued_data string",
            (1, "Ann", True, "lost"),
            (2, "Bo", False, None),
        ),
        "items": frame("item int, label string", (7, "pen")),
    }


@pytest.fixture
def mart(sources):
    def build(*source_names, **spec_kwargs):
        spec = GoldSpec("mart", source_names, **spec_kwargs)
        inputs = [sources[name] for name in spec.inputs]
        df = build_mart(spec, inputs, outlines=inputs)
        assert df.columns[-1] == GOLD_PROCESSED_AT
        return df.drop(GOLD_PROCESSED_AT)

    return build


def test_filters_apply_before_join_to_every_source_where_they_resolve(mart):
    selections = {"amount": "amount", "name": "name"}
    df = mart(
        "sales",
        "buyers",
        joins=[BUYER_JOIN],
        filters=["open", "amount > 10"],
        selections=selections,
    )
    assert_rows(df, (20, "Ann"), (30, None))


def test_filter_must_resolve_against_first_source(mart):
    with pytest.raises(AnalysisException):
        mart("sales", "buyers", joins=[BUYER_JOIN], filters=["name = 'Ann'"])


def test_only_first_source_keeps_system_columns(mart):
    df = mart(
        "sales",
        "buyers",
        joins=[BUYER_JOIN],
        filters=["amount = 10"],
        selections={"note": "_rescued_data"},
    )
    assert_rows(df, ("kept",))


def test_ambiguous_column_requires_qualified_selection(mart):
    df = mart(
        "sales",
        "buyers",
        joins=[BUYER_JOIN],
        selections={"open": "t2.open", "closed": "NOT open"},
    )
    assert_rows(df.distinct(), (True, False), (False, True))
    with pytest.raises(ConfigError, match="open"):
        mart("sales", "buyers", joins=[BUYER_JOIN])


def test_three_sources_are_joined_in_order_and_aggregated(mart):
    df = mart(
        "sales",
        "buyers",
        "items",
        joins=[BUYER_JOIN, Join(using=["item"], right_alias="t3")],
        selections={"purchase": "name || ':' || t3.label"},
        group_by=["purchase"],
        aggregations={"total": "sum(amount)"},
    )
    assert_rows(df, ("Ann:pen", 10), ("Bo:pen", 70))


def test_source_without_join_is_not_read(mart, sources):
    assert mart("sales", "no such table").columns == sources["sales"].columns


def test_selections_support_window_functions(mart):
    df = mart(
        "sales",
        selections={"total": "sum(amount) OVER (PARTITION BY buyer ORDER BY amount)"},
    )
    assert_rows(df, (10,), (30,), (30,), (70,))


@pytest.mark.parametrize("is_salted", [False, True])
def test_predicate_pushdown_and_column_pruning(mart, sources, configure, is_salted):
    if is_salted:
        configure({"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 2})
    sources.update({name: materialize(df) for name, df in sources.items()})
    plan = final_plan(
        mart(
            "sales",
            "buyers",
            joins=[BUYER_JOIN],
            filters=["amount > 10"],
            selections={"name": "name"},
        )
    )
    assert ("salt" in plan) == is_salted
    assert "GreaterThan(amount,10)" in plan
    assert (
        "struct<buyer:int,amount:int>" in plan and "struct<id:int,name:string>" in plan
    )


def test_fills_missing_periods_for_every_member_without_nested_loop_join(frame):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    totals_df = frame(
        "kind string, month date, total long", ("pen", may, 3), (None, june, 4)
    )
    filled_df = fill_missing_periods(
        totals_df, frame("kind string", ("pen",), ("ink",)), "month", {"total": 0}
    )
    assert_rows(
        filled_df, ("pen", may, 3), ("pen", june, 0), ("ink", may, 0), ("ink", june, 0)
    )
    assert not has_nested_loop_join(filled_df)
