"""Tests for the command-line interface."""

from careatlas.cli import JOBS, build_parser, main
from tests.support.tables import read_csv_parts, read_json_lines, read_report


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_keyword_parameters_become_options(spark, awkward, output):
    options = [
        "--no-resume",
        "--specialties",
        "orl",
        "dentiste",
        "--limit",
        "3",
        "--output",
        output,
        "--save",
        "csv",
    ]
    assert main(["ingest_site_b", awkward, *options]) == 0
    assert (
        len(read_csv_parts(output, "ingest_site_b.csv"))
        == read_report(output, "progress.json")["doctors"]
        == 3
    )


def test_single_request_uses_table_path_override(spark, awkward, output, tmp_path):
    table = f"practitioners={awkward}/practitioners.parquet"
    assert (
        main(
            [
                "directory_pages",
                str(tmp_path),
                "--table",
                table,
                "--town",
                "îlot",
                "--output",
                output,
            ]
        )
        == 0
    )
    (page,) = read_json_lines(output, "pages.json")
    assert (page["total"], page["page"], page["limit"], page["data"][0]["row_id"]) == (
        1,
        1,
        50,
        5,
    )


def test_parses_weight_and_weight_list_options(spark, awkward, output):
    options = [
        "--wealth",
        "1",
        "--low-supply",
        "0",
        "--growth",
        "0",
        "--weightings",
        "1,0,0",
        "2,0,0",
    ]
    assert (
        main(
            [
                "opportunity_rank_stability",
                awkward,
                *options,
                "--output",
                output,
                "--save",
                "json",
            ]
        )
        == 0
    )
    ranks = read_json_lines(output, "opportunity_rank_stability.json")
    assert ranks and all(
        row["best_rank"] == row["base_rank"] == row["worst_rank"] for row in ranks
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["stream_zone_density", str(tmp_path), "--files-per-batch", "2"]) == 1
    assert "Table 'practitioners' is absent" in capsys.readouterr().err
