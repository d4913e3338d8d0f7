"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import col, desc

from filmloom.cleaning import rules
from filmloom.operators.picking import top_per_key
from filmloom.reports import charts, markets, people, rankings, summary
from filmloom.search.criteria import Search
from filmloom.search.saved import match_searches
from filmloom.sources import saved_files
from filmloom.sources.tables import filtered, read_catalog, read_table
from tests.support import collect_sorted_values, write_data_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
        return plan

    return explain


@pytest.fixture
def catalog(spark, data_root):
    return read_catalog(spark, str(data_root / "sf0.001"))


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_cleaning_scans_parses_and_shuffles_once_with_partial_aggregation(
    spark, data_root, plan_of
):
    plan = plan_of(
        rules.clean(read_table(spark, str(data_root / "sf0.001"), "raw_films"))
    )
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), plan.count("from_json(")) == (
        1,
        1,
        1,
    )
    assert "partial_min_by" in plan and "homepage" not in plan
    # Operator details are listed from the scan upwards, so this checks that JSON is parsed after the shuffle.
    assert plan.index("from_json(") > plan.index("hashpartitioning(id")


def test_report_uses_column_pruning_and_predicate_pushdown(catalog, plan_of):
    plan = plan_of(markets.yearly_box_office(catalog))
    assert (
        "ReadSchema: struct<release_date:date,budget_musd:double,revenue_musd:double>"
        in plan
    )
    assert extract_pushed_filters(plan) == {
        f"IsNotNull({name})" for name in ("release_date", "budget_musd", "revenue_musd")
    }


def extract_pushed_filters(plan: str) -> set[str]:
    return set(
        re.findall(
            r"\w+\(.*?\)", re.search(r"PushedFilters: \[(.*)\]|\Z", plan)[1] or ""
        )
    )


def test_predicates_on_double_columns_are_pushed_down(catalog, plan_of):
    for condition in (
        "budget_musd >= 10",
        col("budget_musd") >= 10,
        lambda df: df.budget_musd >= 10,
    ):
        ranked_df = rankings.rank_films(catalog, "runtime", condition=condition)
        assert "GreaterThanOrEqual(budget_musd,10.0)" in extract_pushed_filters(
            plan_of(ranked_df)
        )
    assert "IsNotNull(revenue_musd)" in extract_pushed_filters(
        plan_of(charts.revenue_vs_budget_points(catalog))
    )
    highly_rated_df = filtered(catalog, Search(min_rating=8).condition())
    assert "GreaterThanOrEqual(vote_average,8.0)" in extract_pushed_filters(
        plan_of(highly_rated_df)
    )


def test_pushed_down_predicate_treats_nan_as_null(spark, tmp_path):
    films = [
        {"id": n, "budget_musd": budget}
        for n, budget in enumerate([20.0, float("nan"), None, 1.0])
    ]
    catalog = read_catalog(spark, str(write_data_dir(tmp_path, film_catalog=films)))
    assert collect_sorted_values(filtered(catalog, "budget_musd >= 10"), "id") == [(0,)]
    assert collect_sorted_values(
        filtered(catalog, catalog.budget_musd >= 10), "id"
    ) == [(0,)]
    assert collect_sorted_values(
        filtered(catalog, "budget_musd < 10 OR budget_musd IS NULL"), "id"
    ) == [(1,), (2,), (3,)]


def test_rankings_avoid_global_sort(catalog, plan_of):
    plan = plan_of(
        rankings.rank_films(catalog, "runtime", condition="vote_count >= 100")
    )
    assert (
        steps(plan, "TakeOrdered") == 1 and "GreaterThanOrEqual(vote_count,100)" in plan
    )
    assert steps(plan_of(people.top_directors(catalog)), "TakeOrdered") == 1
    assert steps(plan_of(rankings.best_and_worst(catalog)), "Scan") == 2


def test_top_per_key_applies_partial_limit_before_shuffle(catalog, plan_of):
    assert ", 3, Partial" in plan_of(
        top_per_key(catalog, ["genres"], [desc("popularity")], 3)
    )


@pytest.mark.parametrize(
    "report",
    [
        charts.revenue_vs_budget_points,
        charts.popularity_vs_rating_points,
        summary.summary_statistics,
    ],
)
def test_global_aggregates_avoid_windows_and_joins(catalog, plan_of, report):
    assert not re.search("Window|Join", plan_of(report(catalog)))


def test_saved_searches_share_one_scan_without_a_shuffle(catalog, plan_of):
    plan = plan_of(
        match_searches(catalog, {n: Search(cast=f"name {n}") for n in range(20)})
    )
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 0)


def test_regular_csv_files_are_parsed_once_without_a_shuffle(spark, tmp_path, plan_of):
    (tmp_path / "1.csv").write_text("id\n1\n")
    plan = plan_of(saved_files.load_raw(spark, str(tmp_path)))
    assert (steps(plan, "Exchange"), plan.count("regexp_extract_all(")) == (0, 3)
