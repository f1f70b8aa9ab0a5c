"""Test extraction from captured pages against a naive reference parser and hand-checked results."""

import time
from collections import Counter
from itertools import count, groupby

import pytest
from pyspark.sql import functions as F

from careatlas.functions import markup
from careatlas.operators import crawl
from careatlas.plans import pages
from careatlas.sources.tables import read_table
from tests.support import naive_pages as naive
from tests.support.awkward import A, C, day
from tests.support.tables import assert_same_rows, load, write_tables


def parse_captures(data, site, kind, parser) -> list[dict]:
    captures = naive.fetched(data, site, kind)
    return [
        {"capture_id": capture["capture_id"], **row}
        for capture in captures
        for row in parser(capture)
    ]


def make_profile_parser(*fields):
    return lambda capture: [
        {
            name: value
            for name, value in naive.profile(capture["html"]).items()
            if name in fields
        }
    ]


def test_search_page_cards(spark, data):
    expected = parse_captures(
        data, "a", "listing", lambda capture: naive.search_cards(capture["html"])
    )
    assert_same_rows(pages.search_page_cards(spark, data), expected)


def test_profile_addresses(spark, data):
    expected = parse_captures(
        data, "a", "profile", make_profile_parser("adresse_complete", "rule_no")
    )
    assert {row["rule_no"] for row in expected} == {1, 2, 3, 4, 5, None}
    assert_same_rows(pages.profile_addresses(spark, data), expected)


def test_profile_coordinates(spark, data):
    expected = parse_captures(
        data, "a", "profile", make_profile_parser("latitude", "longitude")
    )
    assert_same_rows(pages.profile_coordinates(spark, data), expected)


def test_profile_records(spark, data):
    expected = parse_captures(
        data,
        "b",
        "profile",
        lambda page: [naive.parse_profile_record(page["url"], page["html"])],
    )
    assert_same_rows(pages.profile_records(spark, data), expected)


def test_listing_page_cards(spark, data):
    expected = parse_captures(
        data, "c", "listing", lambda capture: naive.parse_listing_cards(capture["html"])
    )
    assert_same_rows(pages.listing_page_cards(spark, data), expected)


def test_profile_links(spark, data):
    stored_ids = {
        naive.profile_id(row["profile_url"]) for row in load(data, "listings_b")
    } - {None}
    links = Counter(
        link
        for page in naive.fetched(data, "b", "listing")
        for link in naive.profile_links(page["html"])
    )
    expected = [
        dict(
            profile_url=url,
            profile_id=naive.profile_id(url),
            n_captures=n,
            stored=naive.profile_id(url) in stored_ids,
        )
        for url, n in links.items()
    ]
    assert_same_rows(pages.profile_links(spark, data), expected)


def test_pagination_gaps(spark, data):
    captures = [
        row
        for row in load(data, "page_captures")
        if (row["site"], row["kind"]) == ("c", "listing")
    ]
    expected = []
    for url in {row["url"].partition("?")[0] for row in captures}:
        successful = [
            row
            for row in captures
            if row["url"].partition("?")[0] == url and row["status"] == 200
        ]
        last = max(
            [
                1,
                *(
                    naive.number_after(link, "page=") or 1
                    for row in successful
                    for link in naive.hrefs(row["html"])
                ),
            ]
        )
        seen = {
            page
            for row in successful
            if (page := naive.number_after(row["url"], "page=") or 1) <= last
        }
        first_gap = next(page for page in count(1) if page not in seen)
        metrics = dict(
            last_page=last, captured_pages=len(seen), missing_pages=last - len(seen)
        )
        expected.append(
            dict(
                listing_url=url,
                **metrics,
                first_missing=first_gap if first_gap <= last else None,
            )
        )
    assert_same_rows(pages.pagination_gaps(spark, data), expected)


def test_extraction_yield(spark, data):
    record_counters = {
        ("a", "listing"): lambda page: len(naive.search_cards(page["html"])),
        ("a", "profile"): lambda page: int(
            naive.profile(page["html"])["rule_no"] is not None
        ),
        ("b", "listing"): lambda page: len(naive.profile_links(page["html"])),
        ("b", "profile"): lambda page: int(
            naive.parse_profile_record(page["url"], page["html"])["nom_professionnel"]
            != ""
        ),
        ("c", "listing"): lambda page: len(naive.parse_listing_cards(page["html"])),
    }
    expected = []
    for (site, kind), count_records in record_counters.items():
        for date, captures in groupby(
            naive.fetched(data, site, kind), key=lambda page: page["fetched_at"].date()
        ):
            counts = list(map(count_records, captures))
            metrics = dict(
                pages=len(counts), records=sum(counts), barren_pages=counts.count(0)
            )
            rate = metrics["barren_pages"] / len(counts)
            expected.append(
                dict(site=site, kind=kind, fetched_on=date, **metrics, barren_rate=rate)
            )
    assert_same_rows(pages.extraction_yield(spark, data), expected)


def test_extracts_cards_from_malformed_html(spark, awkward):
    cards = (
        pages.search_page_cards(spark, awkward)
        .filter("capture_id = 1")
        .drop("capture_id")
    )
    assert sorted(map(tuple, cards.collect())) == [
        (2, "Dr Lina Sol", f"{A}/praticien/sol", "Pédiatre", "Belport et à distance"),
        (3, 'Dr "New", One', "http://a.example/n", None, None),
        (4, "dr lina sol", f"{A}/praticien/oneil", None, None),
        (5, "Dr No Link", None, "ORL", "Rivé"),
        (6, "Dr Cut Off", f"{A}/praticien/bare", None, None),
    ]


def test_extracts_practitioner_address_from_each_profile_layout(spark, awkward):
    addresses = pages.profile_addresses(spark, awkward).filter(
        "capture_id between 10 and 15"
    )
    assert {row.rule_no: row.adresse_complete for row in addresses.collect()} == {
        1: "4  Rue Neuve",
        2: "Cabinet : 5 Bd Sud",
        3: "7 Rue Est",
        4: "Clinique",
        5: "Grande Avenue",
        None: None,
    }


def test_long_and_deeply_nested_pages_are_fully_parsed(spark, tmp_path):
    cards = "".join(
        f'<h2><a href="/{number}">Dr {number}</a></h2><p>1 Rue des Lilas</p>'
        for number in range(3000)
    )
    nested_html = "<div></b>" * 5000 + "ligne\n" * 20_000 + "Adresse<br>12 Rue du Fond"
    captures = [
        (1, "c", "listing", C, 200, day(0), cards),
        (2, "a", "profile", A, 200, day(0), nested_html),
    ]
    data = write_tables(tmp_path, page_captures=captures)
    assert (
        pages.listing_page_cards(spark, data)
        .filter("nom_professionnel = 'Dr 2999'")
        .first()
        .card_no
        == 3000
    )
    assert (
        pages.profile_addresses(spark, data).first().adresse_complete
        == "12 Rue du Fond"
    )


@pytest.mark.parametrize("wrapper", ["", "<div>"])
def test_cards_without_street_address_parse_in_linear_time(spark, tmp_path, wrapper):
    cards = "".join(
        f'{wrapper}<h2><a href="/{i}">Dr {i}</a></h2><p>Sur rendez-vous</p>'
        for i in range(20_000)
    )
    data = write_tables(
        tmp_path, page_captures=[(1, "c", "listing", C, 200, day(0), cards)]
    )
    start = time.monotonic()
    assert len(pages.listing_page_cards(spark, data).collect()) == 20_000
    assert pages.extraction_yield(spark, data).first().records == 20_000
    assert (
        time.monotonic() - start < 60
    ), "in quadratic time this takes over ten minutes"


def test_corrupted_pages_do_not_fail_extraction(spark, sample):
    # Deliberately corrupt each page: split it, swap the parts, and insert invalid bytes and character references.
    offset = F.pmod(F.xxhash64("capture_id"), F.octet_length("html") + 1).cast("int")
    page, junk = F.col("html").cast("binary"), F.lit(
        b"\xff<a href='&#" + b"9" * 5000 + b";'></p></div><!"
    )
    corrupted_html = F.concat(
        F.substr(page, offset), junk, F.substr(page, F.lit(1), offset)
    ).cast("string")
    captures = read_table(spark, sample, "page_captures")
    yield_dfs = map(
        crawl.extraction_yield, (captures.withColumn("html", corrupted_html), captures)
    )
    recovered_count, baseline_count = (
        df.agg(F.sum("records")).first()[0] for df in yield_dfs
    )
    assert recovered_count > 0.7 * baseline_count


@pytest.mark.parametrize(
    ("html", "paragraphs"),
    [
        ("<p>one<p>two", ["one", "two"]),
        ("<div><p>one</div>outside", ["one"]),
        ("<p>one<div>block</div>", ["one"]),
        ("<P>a</b> < b &lt;c&gt;</P >", ["a < b <c>"]),
        ("<p title='<p>'>one<br>two</p>", ["onetwo"]),
        ("<p>one<!-- <p>never closed", ["one"]),
        ("<style>p { content: '<p>' }</style><p>one<a href='cut", ["one"]),
        ('<script src="x.js" /><p>one', ["one"]),
        ("<textarea><p>typed</p></textarea><p>one", ["one"]),
        ("<<>></></p><?php ?>", []),
        ("<p class='x'/>outside<p id=a/>inside", ["", "inside"]),
    ],
)
def test_malformed_html_is_parsed_leniently(html, paragraphs):
    assert (
        markup.every(markup.kind("p"), markup.text()).take(
            markup.HtmlPage(html), markup.ROOT
        )
        == paragraphs
    )
