"""Check that physical plans scale to large inputs: shuffle counts, filter pushdown and column pruning."""

import re
from collections import Counter
from pathlib import Path

import pytest

from careatlas.cli import JOBS
from careatlas.operators import ingestion, joins, merging, raw_files
from careatlas.plans import cleaning
from careatlas.plans.merging import read_unioned_listings
from careatlas.sources.tables import read_table
from tests.support import naive_pages


@pytest.fixture
def large(sample) -> str:
    """Return the path to the dataset with 80,000 practitioners."""
    return str(Path(sample).with_name("sf0.1"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_merge_uses_single_shuffle_with_partial_aggregation(spark, large, plan_of):
    plan = plan_of(merging.merge_listings(read_unioned_listings(spark, large)))
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_min_by" in plan
    assert not re.search("Join|Window|Python", plan)


def test_cleaning_uses_single_shuffle_and_no_python_udfs(spark, large, plan_of):
    plan = plan_of(cleaning.clean(read_table(spark, large, "listings_a"), large))
    assert count_plan_nodes(plan, "Exchange") == 1 and not re.search(
        "Window|Python", plan
    )


@pytest.mark.parametrize(
    "job",
    ["search_page_cards", "profile_addresses", "profile_records", "listing_page_cards"],
)
def test_page_jobs_push_down_filters_parse_once_and_do_not_shuffle_html(
    spark, large, plan_of, job
):
    plan = plan_of(JOBS[job](spark, large))
    assert re.search(
        r"PushedFilters: .*EqualTo\(site,.\), EqualTo\(kind,\w+\), Equal\w+\(status,200\)",
        plan,
    )
    assert count_plan_nodes(plan, "ArrowEvalPython") == 1
    assert not re.search(r"\) Exchange\nInput .*html", plan)


@pytest.mark.parametrize(
    "job", ["sufficiency_table", "town_vs_national", "town_supply", "national_kpis"]
)
def test_indicators_scan_practitioners_once_with_column_pruning(
    spark, large, plan_of, job
):
    plan = plan_of(JOBS[job](spark, large))
    scans = re.findall(
        r"practitioners.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: (.*)", plan
    )
    assert scans == ["struct<specialite_clean:string,ville:string>"]


def test_extraction_yield_uses_single_scan_for_all_page_kinds(spark, large, plan_of):
    plan = plan_of(JOBS["extraction_yield"](spark, large))
    assert (
        count_plan_nodes(plan, "Scan parquet")
        == count_plan_nodes(plan, "ArrowEvalPython")
        == 1
    )
    assert not re.search(r"\) Exchange\nInput .*html", plan)


def test_parses_only_latest_capture_of_requested_profiles(spark, sample, plan_of):
    requested = dict(sorted(naive_pages.latest_profiles(sample).items())[::3])
    links = spark.createDataFrame(
        [(url,) for url in [*requested, *requested, None, "unknown"]],
        "profile_url string",
    )
    selected_df = ingestion.select_captures_to_parse(
        read_table(spark, sample, "page_captures"), "a", links
    )
    assert {row.capture_id for row in selected_df.collect()} == {
        profile["capture_id"] for profile in requested.values()
    }

    plan = plan_of(ingestion.get_latest_profiles(selected_df))
    assert plan.index("ArrowEvalPython") < plan.index("BroadcastHashJoin LeftSemi")
    assert not re.search(r"Exchange\nInput .*html", plan)


@pytest.mark.parametrize("words", [1, 64, joins.SIEVE_WORDS])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    passed_ids = [
        row.id
        for row in joins.bloom_prefilter(
            spark.range(5000), spark.range(0, 5000, 10), "id"
        ).collect()
    ]
    assert set(passed_ids) >= set(range(0, 5000, 10)) and len(passed_ids) == len(
        set(passed_ids)
    )
    false_positive_rate = 1 - (1 - 1 / (64 * words)) ** 500
    assert len(passed_ids) == pytest.approx(500 + 4500 * false_positive_rate, rel=0.05)


def test_file_deduplication_shuffles_only_duplicate_files(spark, large):
    files = read_table(spark, large, "csv_files")
    delivery_counts = Counter(row.file_id for row in files.select("file_id").collect())
    deduplicated_df = raw_files.deduplicate_new_files(files)
    assert sorted(row.file_id for row in deduplicated_df.collect()) == sorted(
        delivery_counts
    )

    final_plan = (
        deduplicated_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    )
    stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        final_plan.collectLeaves()
    )
    shuffled = [
        stage.getRuntimeStatistics().rowCount().get()
        for stage in stages
        if stage.nodeName() == "ShuffleQueryStage"
    ]
    assert (
        0
        < sum(int(str(n_rows)) for n_rows in shuffled)
        <= sum(count for count in delivery_counts.values() if count > 1)
    )


@pytest.mark.parametrize(
    ("job", "scans"), [("economic_opportunity_ranking", 0), ("saturation_labels", 1)]
)
def test_global_aggregates_use_materialized_zones_without_global_window(
    spark, large, plan_of, job, scans
):
    main_plan, subqueries = plan_of(JOBS[job](spark, large)).split(
        "===== Subqueries ====="
    )
    assert "SinglePartition" not in main_plan
    assert (main_plan + subqueries).count("practitioners.parquet") == scans
