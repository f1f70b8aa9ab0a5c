"""Extract cards, profiles and links from captured HTML pages.

Pages are parsed map-side, so only the extracted fields are shuffled, never the HTML. The operators do not
deduplicate redelivered captures, and all of them also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions import urls
from careatlas.functions.address import remove_country, strip_separators
from careatlas.functions.markup import (
    every,
    extract,
    first,
    href,
    inside,
    kind,
    from_parent,
    select_first,
    with_leading_phrase,
    record,
    text,
    with_attribute,
    with_text,
)
from careatlas.functions.text import (
    extract_first_group,
    first_matching_rule,
    empty_to_null,
    default_if_empty,
    null_to_empty,
    collapse_whitespace,
    title_case,
    trim,
)
from careatlas.vocabulary import UNSPECIFIED

CAPTURE = ("capture_id", "url", "fetched_at")
HTTP_OK = 200

_HEADING_LINK = inside(kind("h2"), kind("a"))
_LINK = record(text=text(), href=href())
_ALL_HREFS = every(kind("a"), href())

# Site a, search page: the fields of a result card.
_CARD_LINK = record(text=text(" "), href=href())
_SEARCH_CARDS = every(
    kind("div.result-box"),
    record(
        heading=first(_HEADING_LINK, _CARD_LINK),
        subheading=first(inside(kind("h3"), kind("a")), _CARD_LINK),
        photo=first(kind("a.profile_url"), _CARD_LINK),
        button=first(kind("a.btn-profile"), _CARD_LINK),
        paragraphs=every(kind("p"), text(" ")),
    ),
)

# Site a, profile: selectors for blocks about other practitioners (excluded) and for the address in each layout.
_ABOUT_OTHERS = (
    kind(
        ".availabilities-block", ".rdv-block", ".booking-block", ".card-similar-doctor"
    ),
    select_first(
        with_leading_phrase(
            kind("div", "section"), "rendez-vous disponibles", within=50
        )
    ),
)
_PIN = kind("i.fa-map-marker", "i.fa-location-dot", "span.address", ".doctor-address")
_SECTIONS = ("indications", "access", "cabinet")
_LINES = text("\n")
_PROFILE = record(
    info=first(kind(".info-section"), _LINES),
    pin=first(_PIN, from_parent(_LINES)),
    **{
        name: first(inside(kind(f".{name}-section"), kind("p")), _LINES)
        for name in _SECTIONS
    },
    page=_LINES,
    hrefs=_ALL_HREFS,
)

# Site a, profile: patterns that match an address label and capture the address from one of the following lines.
_NEXT_THREE_LINES = r".*+\n(?:.*+\n){0,2}?"
_AFTER_ACCESS = r"(?idU)accès.*+\n(.+)"
_OTHER_PLACE = rf"(?idU)(?:autres lieux|lieu de consultation){_NEXT_THREE_LINES}(?!.*prendre rdv)(.{{6,}})"
_STREET_LINE = rf"(?idU)(?:accès|adresse){_NEXT_THREE_LINES}(?=.*(?:\d|rue|bd|avenue|quartier|boulevard))(.{{9,}})"
_MAP_POSITION = r"q=([-\d.]+,[-\d.]+)"

# Site b, profile.
_RECORD = record(
    name=first(kind("h1"), text()),
    links=every(kind("a"), _LINK),
    address_parts=every(kind("span.profile__adr"), text()),
)

# Site c, listing: featured cards tag the address; in basic cards, match a long paragraph with a digit or street keyword.
_STREET_PARAGRAPH = r"(?i)^(?=.{11}).*?(?:\d|rue|bd|av|lot|hay|quartier|imm)"
_LISTING_CARDS = record(
    featured=every(
        kind("div.result-search-item-profession"),
        record(
            link=first(_HEADING_LINK, _LINK),
            address=first(
                with_attribute(kind("p"), "itemprop", "streetAddress"), text()
            ),
        ),
    ),
    basic=every(
        kind("h2"),
        record(
            link=first(kind("a"), _LINK),
            address=from_parent(first(with_text(kind("p"), _STREET_PARAGRAPH), text())),
        ),
    ),
)


def filter_captures(captures: DataFrame, site: str, kind: str) -> DataFrame:
    """Filter captures by site and page kind (listing or profile)."""
    return captures.filter((F.col("site") == site) & (F.col("kind") == kind))


def succeeded() -> Column:
    return F.col("status").eqNullSafe(HTTP_OK)


def fetched(captures: DataFrame, site: str, kind: str) -> DataFrame:
    """Return the successful captures for a site and page kind (listing or profile)."""
    return filter_captures(captures, site, kind).filter(succeeded())


def extract_hrefs(html: Column | str) -> Column:
    """Extract the ``href`` of every link on the page."""
    return extract(html, _ALL_HREFS)


def _extract_card_name(card: Column) -> Column:
    return collapse_whitespace(F.coalesce(card["heading"], card["subheading"])["text"])


def extract_raw_cards(html: Column | str) -> Column:
    """Extract the raw fields of each result card on a site a search page."""
    return extract(html, _SEARCH_CARDS)


def search_cards(captures: DataFrame) -> DataFrame:
    """Extract the result cards from site a's search pages.

    Cards without a name are dropped, but still count towards ``card_no``.
    """
    return parse_raw_cards(fetched(captures, "a", "listing"), extract_raw_cards("html"))


def parse_raw_cards(pages: DataFrame, raw_cards: Column) -> DataFrame:
    """Parse the output of ``extract_raw_cards`` into rows with the ``search_cards`` schema."""
    cards_df = pages.select(*CAPTURE, F.posexplode(raw_cards).alias("position", "card"))
    link = empty_to_null(
        F.coalesce("card.photo", "card.heading", "card.button")["href"]
    )
    split_paragraphs = F.transform(
        "card.paragraphs",
        lambda paragraph: F.split(collapse_whitespace(paragraph), " à (?=..)", 2),
    )
    return (
        cards_df.withColumns(
            {
                "nom_professionnel": _extract_card_name(F.col("card")),
                "practice": F.get(
                    F.filter(split_paragraphs, lambda parts: F.size(parts) == 2), 0
                ),
            }
        )
        .filter(F.col("nom_professionnel") != "")
        .select(
            *CAPTURE,
            (F.col("position") + 1).alias("card_no"),
            "nom_professionnel",
            urls.to_absolute_url(urls.strip_query_string(link), "a").alias(
                "profile_url"
            ),
            F.get("practice", 0).alias("specialite"),
            F.get("practice", 1).alias("ville"),
        )
    )


def _clean_lines(text_col: str, separator: str) -> Column:
    """Trim each line, drop empty lines and join the rest with ``separator``."""
    return F.regexp_replace(
        trim(text_col), r"(?U)(?<!\s)[\s&&[^\r\n]]*+[\r\n]\s*+", separator
    )


def _extract_profile_address(parsed_col: str) -> Column:
    """Extract the address from a parsed site a profile, as a struct of ``value`` and the layout's ``rule_no``."""
    page_lines = _clean_lines(f"{parsed_col}.page", "\n")
    paragraphs = F.array(
        *(_clean_lines(f"{parsed_col}.{name}", " ") for name in _SECTIONS)
    )
    return first_matching_rule(
        extract_first_group(_clean_lines(f"{parsed_col}.info", "\n"), _AFTER_ACCESS),
        empty_to_null(_clean_lines(f"{parsed_col}.pin", " ")),
        F.get(F.filter(paragraphs, lambda paragraph: F.length(paragraph) > 8), 0),
        extract_first_group(page_lines, _OTHER_PLACE),
        extract_first_group(page_lines, _STREET_LINE),
    )


def extract_profile_details(captures: DataFrame) -> DataFrame:
    """Extract the address, the matching layout's rule number and the coordinates from site a's profiles."""
    pages = fetched(captures, "a", "profile").select(
        *CAPTURE, extract("html", _PROFILE, _ABOUT_OTHERS).alias("found")
    )
    map_link = F.get(F.filter("found.hrefs", lambda link: link.contains("/maps?q=")), 0)
    coordinates = F.split(extract_first_group(map_link, _MAP_POSITION), ",")
    return pages.withColumns(
        {"address": _extract_profile_address("found"), "position": coordinates}
    ).select(
        *CAPTURE,
        F.col("address.value").alias("adresse_complete"),
        "address.rule_no",
        F.get("position", 0).alias("latitude"),
        F.get("position", 1).alias("longitude"),
    )


def _is_profile_link(link: Column) -> Column:
    return link.contains("/dr-") & link.contains("/medecin/")


def profile_links(captures: DataFrame) -> DataFrame:
    """Extract the profile URLs from site b's listing pages."""
    link = F.col("link")
    return (
        fetched(captures, "b", "listing")
        .select("capture_id", F.explode(extract_hrefs("html")).alias("link"))
        .filter(_is_profile_link(link))
        .select("capture_id", urls.to_absolute_url(link, "b").alias("profile_url"))
    )


def profile_records(captures: DataFrame) -> DataFrame:
    """Extract one raw record per site b profile. Specialty and town use the breadcrumb, falling back to the URL."""

    def to_breadcrumb(link: Column) -> Column:
        return F.struct(
            collapse_whitespace(link["text"]).alias("text"),
            urls.depth(link["href"]).alias("depth"),
        )

    def extract_label(depth: int, url_pattern: str) -> Column:
        breadcrumb = F.get(
            F.filter("crumbs", lambda x: (x["depth"] == depth) & (x["text"] != "")), 0
        )
        return null_to_empty(
            F.coalesce(
                breadcrumb["text"],
                urls.slug_to_label(extract_first_group("url", url_pattern)),
            )
        )

    def clean_address_part(part: Column) -> Column:
        return strip_separators(
            remove_country(
                F.regexp_replace(collapse_whitespace(part), r"(?U)\d{5}\s*", "")
            )
        )

    pages = fetched(captures, "b", "profile").select(
        *CAPTURE, extract("html", _RECORD).alias("found")
    )
    breadcrumbs = F.transform(
        F.filter("found.links", lambda link: link["href"].contains("/medecin/")),
        to_breadcrumb,
    )
    address_parts = F.array_remove(
        F.transform("found.address_parts", clean_address_part), ""
    )
    return pages.withColumn("crumbs", breadcrumbs).select(
        *CAPTURE,
        null_to_empty(title_case(collapse_whitespace("found.name"))).alias(
            "nom_professionnel"
        ),
        extract_label(2, "/medecin/([^/]+)/").alias("specialite"),
        extract_label(3, "/medecin/[^/]+/([^/]+)/").alias("ville"),
        F.array_join(address_parts, ", ").alias("adresse_complete"),
    )


def _with_listing_cards(pages: DataFrame, parsed_col: str) -> DataFrame:
    """Add a ``cards`` array from parsed site c listings. Sorting by name allows deduplication in a single pass."""

    def build_cards(card_type: str) -> Column:
        return F.transform(
            F.filter(
                f"{parsed_col}.{card_type}", lambda card: card["link"].isNotNull()
            ),
            lambda card, index: F.struct(
                collapse_whitespace(card["link"]["text"]).alias("name"),
                F.struct(
                    F.lit(card_type == "basic").alias("basic"), index.alias("place")
                ).alias("order"),
                card["link"]["href"].alias("href"),
                card["address"].alias("address"),
            ),
        )

    def should_keep(card: Column, index: Column) -> Column:
        is_first_occurrence = (card["name"] != "") & ~card["name"].eqNullSafe(
            F.get("by_name", index - 1)["name"]
        )
        return ~card["order"]["basic"] | is_first_occurrence

    deduplicated_cards = F.transform(
        F.filter("by_name", should_keep),
        lambda card: F.struct(card["order"], card.alias("card")),
    )
    sorted_pages = pages.withColumn(
        "by_name", F.sort_array(F.concat(build_cards("featured"), build_cards("basic")))
    )
    return sorted_pages.withColumn("cards", F.sort_array(deduplicated_cards)["card"])


def extract_listing_cards(captures: DataFrame) -> DataFrame:
    """Extract the cards from site c's listings: featured cards, then basic cards whose name is new to the page."""
    pages = fetched(captures, "c", "listing").select(
        *CAPTURE, extract("html", _LISTING_CARDS).alias("found")
    )
    address = strip_separators(remove_country(collapse_whitespace("card.address")))
    return (
        _with_listing_cards(pages, "found")
        # posexplode_outer stops the optimizer from inlining the sort into a filter, where it would run once per card.
        .select(*CAPTURE, F.posexplode_outer("cards").alias("position", "card"))
        .filter(F.isnotnull("position"))
        .select(
            *CAPTURE,
            (F.col("position") + 1).alias("card_no"),
            (~F.col("card.order.basic")).alias("featured"),
            F.col("card.name").alias("nom_professionnel"),
            urls.to_absolute_url(null_to_empty("card.href"), "c").alias("profile_url"),
            default_if_empty(address, UNSPECIFIED).alias("adresse_complete"),
        )
    )


def count_records_per_capture(captures: DataFrame) -> DataFrame:
    """Count the ``records`` extracted from each successful capture, across all sites and kinds, in a single scan."""

    def select_html(site: str, kind: str) -> Column:
        return F.when((F.col("site") == site) & (F.col("kind") == kind), F.col("html"))

    id_cols = ("capture_id", "site", "kind", "fetched_at")
    pages = captures.filter(succeeded()).select(
        *id_cols,
        extract(select_html("a", "listing"), _SEARCH_CARDS).alias("search"),
        extract(select_html("a", "profile"), _PROFILE, _ABOUT_OTHERS).alias("profile"),
        extract_hrefs(select_html("b", "listing")).alias("links"),
        extract(select_html("b", "profile"), _RECORD).alias("record"),
        extract(select_html("c", "listing"), _LISTING_CARDS).alias("listing"),
    )
    profile_urls = F.transform(
        F.filter("links", _is_profile_link),
        lambda link: urls.to_absolute_url(link, "b"),
    )
    record_count = (
        F.size(F.filter("search", lambda card: _extract_card_name(card) != ""))
        + F.isnotnull(_extract_profile_address("profile")).cast("int")
        + F.size(F.array_distinct(profile_urls))
        + (null_to_empty(collapse_whitespace("record.name")) != "").cast("int")
        + F.size("cards")
    )
    return _with_listing_cards(pages, "listing").select(
        *id_cols, record_count.alias("records")
    )
