"""Tests for the outputs and options of the directory and reporting jobs."""

import csv
import html
import re
from pathlib import Path

import pytest

from careatlas import Catalog, MissingInputError
from careatlas.plans import (
    directory,
    directory_sql,
    reporting,
    reporting_sql,
    territory,
    territory_sql,
)
from tests.support.awkward import BOM
from tests.support.tables import (
    assert_same_rows,
    load,
    read_csv_parts,
    read_json_lines,
    read_report,
    run_sql,
    write_tables,
)


def test_missing_practitioners_table_raises_clear_error(spark, tmp_path):
    for job in (directory.directory_stats, territory.build_territory_indices):
        with pytest.raises(MissingInputError, match="'practitioners' is absent"):
            job(spark, str(tmp_path))


def test_export_does_not_overwrite_unmanaged_folder(spark, awkward, output):
    user_file = Path(output, "spreadsheets", "budget.csv")
    user_file.parent.mkdir(parents=True)
    user_file.write_text("kept")
    with pytest.raises(FileExistsError, match="spreadsheets"):
        reporting.export_dashboard_tables(spark, awkward, output)
    assert user_file.read_text() == "kept"


def test_rankings_are_written_in_rank_order(spark, awkward, output):
    directory.town_counts(spark, awkward, output)
    assert read_json_lines(output, "towns.json") == run_sql(
        awkward, f"{directory_sql.TOWN_COUNTS} ORDER BY rank_no"
    )

    ranked = directory.specialty_opportunities(
        spark, awkward, output, smallest_town=1
    ).orderBy("specialite", "rank_no")
    expected = [
        {**row.asDict(), "score_opportunite": round(row.score_opportunite, 4)}
        for row in ranked.collect()
    ]
    assert read_json_lines(output, "opportunities.json") == expected
    assert "Îlot" in {row["ville"] for row in expected}


def test_pages_are_written_with_full_rows_and_blanks_for_missing_values(
    spark, awkward, output
):
    rows_by_id = {
        row["row_id"]: {
            name: "" if value is None or value != value else value
            for name, value in row.items()
        }
        for row in load(awkward, "practitioners")
    }
    responses = {
        row.request_id: row
        for row in directory.directory_pages(spark, awkward, output).collect()
        if row.valid
    }
    pages = read_json_lines(output, "pages.json")
    assert sorted(page["request_id"] for page in pages) == sorted(responses)
    for page in pages:
        response = responses[page["request_id"]]
        assert (page["total"], page["data"]) == (
            response.total,
            [rows_by_id[row_id] for row_id in response.row_ids],
        )


def test_keyset_pagination_returns_all_rows(spark, awkward):
    seen = []
    while page := directory.directory_pages(
        spark, awkward, limit=70, after_row_id=max(seen, default=None)
    ).first()[-1]:
        seen += page
    assert seen == sorted(row["row_id"] for row in load(awkward, "practitioners"))


def test_map_point_filters_are_case_insensitive(spark, awkward, output):
    directory.map_points(
        spark, awkward, output, town="BELPORT", specialty="généraliste"
    )
    sql = f"{directory_sql.MAP_POINTS} AND lower(ville) = 'belport' AND specialite_clean = 'Généraliste'"
    assert_same_rows(read_json_lines(output, "points.json"), run_sql(awkward, sql))


def test_search_exports_matches_and_counts_per_term(spark, awkward, output):
    match_count = directory.search_directory(spark, awkward, output).count()
    counts = {
        row["term"]: row["matches"]
        for row in read_json_lines(output, "matches_per_term.json")
    }
    assert (
        len(read_csv_parts(output, "matches.csv"))
        == sum(counts.values())
        == match_count
    )
    assert (counts["%"], counts["dentiste belport"]) == (1, 0)
    assert [
        row.row_id
        for row in directory.search_directory(spark, awkward, text=" ÎLOT").collect()
    ] == [5]


def test_pattern_search_is_case_insensitive(spark, awkward):
    assert [
        row.row_id
        for row in directory.search_by_pattern(
            spark, awkward, text=r"^î\w+T$"
        ).collect()
    ] == [5]


def test_pattern_search_matches_python_re_and_reports_malformed_patterns(
    spark, data, output, tmp_path
):
    malformed = ["(", "*a", "[a", "\\"]
    patterns = ["dent", "%", "dr. a", "^(orl|pédiatre)$", r"\bb\w{2,4}\b", "[éè].*e$"]
    requests = [
        {"endpoint": "search", "search_text": text}
        for text in [*patterns, *malformed, " DENT ", "", None]
    ]
    folder = write_tables(tmp_path, user_requests=requests)
    catalog = Catalog(folder, {"practitioners": f"{data}/practitioners.parquet"})
    fields = {
        "in_name": "nom_professionnel",
        "in_specialty": "specialite_clean",
        "in_town": "ville",
    }
    expected = []
    for row in load(data, "practitioners"):
        for term in patterns:
            flags = {
                flag: bool(re.search(term, (row[name] or "").lower()))
                for flag, name in fields.items()
            }
            expected += (
                [{"term": term, "row_id": row["row_id"], **flags}]
                if any(flags.values())
                else []
            )
    assert_same_rows(directory.search_by_pattern(spark, catalog, output), expected)
    assert len(read_csv_parts(output, "matches.csv")) == len(expected)
    report = read_json_lines(output, "matches_per_term.json")
    assert {row["term"] for row in report if row["malformed"]} == set(malformed)
    assert sum(row["matches"] for row in report) == len(expected)


def test_district_gaps_for_single_town_write_chart_data(spark, awkward, output):
    response = directory.requested_district_gaps(
        spark, awkward, output, town="Belport", specialty="Inconnue"
    ).first()
    assert response.gaps == ["Les Oliviers", "Mélo", "Sidi Mélo"]
    bars = [
        (bar["nb_medecins"], bar["quartier_clean"])
        for bar in read_json_lines(output, "gap_charts.json")
    ]
    assert bars == sorted(zip(response.densities, response.gaps))


def test_territory_indices_are_written_from_population_csv(
    spark, awkward, output, tmp_path
):
    population = load(awkward, "town_population")
    with open(tmp_path / "population.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, sorted(population[0]))
        writer.writeheader()
        writer.writerows(population)
    catalog = Catalog(awkward, {"town_population": f"{tmp_path}/population.csv"})
    territory.build_territory_indices(spark, catalog, output)
    for table, sql in {
        "indices": territory_sql.BUILD_TERRITORY_INDICES,
        "diversity": territory_sql.TOWN_DIVERSITY,
        "generalist_ratio": territory_sql.GENERALIST_RATIO,
        "centroids": territory_sql.TOWN_CENTROIDS,
    }.items():
        assert_same_rows(load(output, table), run_sql(awkward, sql))


def test_comparisons_are_exported_to_three_decimals(spark, awkward, output):
    comparisons = territory.compare_towns(spark, awkward, output).collect()
    exported = read_csv_parts(output, "comparisons.csv")
    assert sorted(row["shannon"] for row in exported) == sorted(
        f"{row.shannon:.3f}" for row in comparisons
    )


def test_exploration_report_writes_all_charts(spark, awkward, output):
    reporting.exploration_report(spark, awkward, output)
    assert len(list(Path(output, "rankings.parquet").glob("chart=*"))) == 5
    assert_same_rows(
        load(output, "heatmap"), run_sql(awkward, reporting_sql.SPECIALTY_TOWN_HEATMAP)
    )
    assert_same_rows(
        load(output, "top_districts"),
        run_sql(awkward, reporting_sql.TOP_DISTRICTS_BY_TOWN),
    )
    assert_same_rows(
        load(output, "points"),
        run_sql(awkward, f"{directory_sql.MAP_POINTS} AND in_box"),
    )
    assert read_report(output, "summary.json") == {
        "rows": 161,
        "towns": 9,
        "specialties": 12,
    }


def test_heatmap_matrix_has_one_column_per_town(spark, awkward, output):
    cells = (
        reporting.specialty_town_heatmap(spark, awkward, output)
        .orderBy("specialty_rank", "town_rank")
        .collect()
    )
    matrix = read_csv_parts(output, "heatmap_matrix.csv")
    assert list(matrix[0])[:2] == ["specialite_clean", "Belport"]
    assert [int(count) for row in matrix for count in list(row.values())[1:]] == [
        cell.nb_medecins for cell in cells
    ]


def test_spreadsheet_export_overwrites_previous_run(spark, sample, awkward, output):
    folder = Path(output, "spreadsheets", "files")
    reporting.export_dashboard_tables(spark, sample, output)
    row_counts = dict(
        reporting.export_dashboard_tables(spark, awkward, output)
        .select("file_name", "row_count")
        .collect()
    )
    contents = {
        path.name: path.read_text()
        for path in folder.iterdir()
        if path.name[0] not in "._"
    }
    assert {
        name: len(text.splitlines()) - 1 for name, text in contents.items()
    } == row_counts
    assert all(text.startswith(BOM) for text in contents.values())

    sql = f"{territory_sql.SUFFICIENCY_TABLE} WHERE specialite_clean = 'Psychiatre/Psychologue' ORDER BY rank_no"
    assert list(csv.reader(contents["ISM_Psychiatre-Psychologue.csv"].splitlines()))[
        1:
    ] == [
        [
            row["ville"],
            str(row["nb_medecins"]),
            str(row["population"]),
            f"{row['ism']:.3f}",
            row["statut"],
        ]
        for row in run_sql(awkward, sql)
    ]


def test_town_reports_show_metrics_and_top_opportunities(spark, data, output):
    reports = {
        row.ville: row for row in reporting.town_reports(spark, data, output).collect()
    }
    profiles = run_sql(data, territory_sql.TOWN_PROFILES)
    gaps = run_sql(
        data,
        f"{territory_sql.TOWN_OPPORTUNITIES} QUALIFY opportunite AND rank_no <= 10 ORDER BY rank_no",
    )
    assert len(reports) == len(profiles)
    for town in profiles:
        page = Path(
            output, "town_reports", "files", reports[town["ville"]].stored_as
        ).read_text()
        assert (
            f"<h1>Profil médical — {html.escape(town['ville'], quote=False)}</h1>"
            in page
        )
        metrics = [
            cell.replace(" ", "") for cell in re.findall("</th><td>(.*)</td>", page)
        ]
        assert metrics[:3] == [
            str(town["population"] or "N/D"),
            str(town["nb_medecins"]),
            str(town["nb_gen"]),
        ]
        assert metrics[5].startswith("∞") == (town["nb_spec_total"] == 0)
        opportunities = re.findall("<tr><td>(.*?)</td>.*<td>(.*)</td>", page)
        assert [
            (specialty, float(gap.replace(",", ".")))
            for specialty, gap in opportunities
        ] == [
            (gap["specialite_clean"], gap["ecart"])
            for gap in gaps
            if gap["ville"] == town["ville"]
        ]


def test_town_narratives_have_three_sentences_and_recommend_top_opportunities(
    spark, data
):
    narratives = {
        row.ville: row.narrative
        for row in reporting.town_narratives(spark, data).collect()
    }
    profiles = run_sql(data, territory_sql.TOWN_PROFILES)
    assert len(narratives) == len(profiles)
    for town in profiles:
        size, supply, recommendation = (
            narratives[town["ville"]].removeprefix(town["ville"]).split(". ")
        )
        assert f"compte{town['nb_medecins']}médecin" in size.replace(" ", "")
        assert all(specialty in supply for specialty in town["top_specialties"])
        assert all(
            specialty in recommendation for specialty in town["top_opportunities"]
        )
        assert recommendation.startswith("Aucune") == (not town["top_opportunities"])
