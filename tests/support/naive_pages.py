"""Reference implementation of the page-parsing jobs, using the standard library's HTML parser on each capture."""

import re
from html.parser import HTMLParser
from urllib.parse import urlsplit
from xml.etree.ElementTree import Element, SubElement

from careatlas.vocabulary import UNSPECIFIED
from tests.support.naive_text import without
from tests.support.tables import load


class Page(HTMLParser):
    """HTML parsed into an element tree, with each text node stored as a separate element."""

    def __init__(self, html: str | None):
        super().__init__()
        self.root = Element("page")
        self.open = [self.root]
        self.feed(html or "")
        self.close()
        self.parent = {child: parent for parent in self.root.iter() for child in parent}

    def handle_starttag(self, tag, attrs):
        open_tag = self.open[-1].tag
        if (open_tag == "p" and tag not in ("a", "b", "i", "br", "span")) or {
            open_tag,
            tag,
        } <= {"dd", "dt"}:
            self.open.pop()
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        self.open = self.open[: depths[-1]] if depths else self.open

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            SubElement(self.open[-1], "text").text = data


def find(scope: Element, *selectors: str) -> list[Element]:
    """Return the descendants matching any selector of the form ``tag``, ``tag.class`` or ``.class``."""

    def get_selectors(element: Element) -> set[str]:
        classes = element.get("class", "").split()
        return {element.tag} | {
            f"{tag}.{name}" for name in classes for tag in (element.tag, "")
        }

    return [
        element
        for element in scope.iterfind(".//*")
        if get_selectors(element) & set(selectors)
    ]


def words(element: Element, tags_as: str = "") -> str:
    return " ".join(tags_as.join(element.itertext()).split())


def lines(element: Element) -> list[str]:
    return [
        line
        for fragment in element.itertext()
        for line in map(str.strip, fragment.splitlines())
        if line
    ]


def fetched(data_dir: str, site: str, kind: str) -> list[dict]:
    """Return the successful captures, deduplicated by ``capture_id`` and sorted oldest first."""
    rows = {row["capture_id"]: row for row in load(data_dir, "page_captures")}.values()
    successful = [
        row
        for row in rows
        if (row["site"], row["kind"], row["status"]) == (site, kind, 200)
    ]
    return sorted(successful, key=lambda row: (row["fetched_at"], row["capture_id"]))


def _absolute_url(link: str, site: str) -> str:
    return link if link[:4] == "http" else f"https://{site}.example{link}"


def number_after(text: str, marker: str) -> int | None:
    return next((int(digits) for digits in re.findall(f"{marker}([0-9]+)", text)), None)


def hrefs(html: str | None) -> list[str]:
    return [link.get("href", "") for link in find(Page(html).root, "a")]


def search_cards(html: str | None) -> list[dict]:
    cards = []
    for card_no, card in enumerate(find(Page(html).root, "div.result-box"), start=1):
        names = [
            words(link, " ")
            for link in card.findall(".//h2//a") + card.findall(".//h3//a")
        ]
        links = (
            find(card, "a.profile_url")
            + card.findall(".//h2//a")
            + find(card, "a.btn-profile")
        )
        href = links[0].get("href") if links else None
        specialty_town_pairs = [
            words(paragraph, " ").partition(" à ")[::2] for paragraph in find(card, "p")
        ]
        specialty, town = next(
            (pair for pair in specialty_town_pairs if len(pair[1]) > 1), (None, None)
        )
        if names and names[0]:
            url = _absolute_url(href.partition("?")[0], "a") if href else None
            fields = dict(
                nom_professionnel=names[0],
                profile_url=url,
                specialite=specialty,
                ville=town,
            )
            cards.append({"card_no": card_no, **fields})
    return cards


def _lines_after(
    text_lines: list[str], phrases: tuple[str, ...], max_lines: int
) -> list[str]:
    starts = [
        index + 1
        for index, line in enumerate(text_lines)
        if any(phrase in line.lower() for phrase in phrases)
    ]
    return [line for start in starts for line in text_lines[start : start + max_lines]]


def _looks_like_address(text: str, street_keywords: str) -> bool:
    return any(
        keyword in text.lower() for keyword in [*"0123456789", *street_keywords.split()]
    )


def profile(html: str | None) -> dict:
    page = Page(html)
    for block in find(
        page.root,
        ".availabilities-block",
        ".rdv-block",
        ".booking-block",
        ".card-similar-doctor",
    ):
        page.parent[block].remove(block)
    blocks = find(page.root, "div", "section")
    for block in [
        node
        for node in blocks
        if "rendez-vous disponibles" in " ".join(lines(node))[:50].lower()
    ][:1]:
        page.parent[block].remove(block)

    root, text_lines = page.root, lines(page.root)
    address_markers = find(
        root, "i.fa-map-marker", "i.fa-location-dot", "span.address", ".doctor-address"
    )
    section_groups = [
        find(root, f".{name}-section") for name in ("indications", "access", "cabinet")
    ]
    paragraphs = [
        [" ".join(lines(p)) for section in group for p in find(section, "p")]
        for group in section_groups
    ]
    location_lines = _lines_after(
        text_lines, ("autres lieux", "lieu de consultation"), 3
    )
    address_lines = _lines_after(text_lines, ("accès", "adresse"), 3)
    candidates = [
        [
            line
            for info in find(root, ".info-section")[:1]
            for line in _lines_after(lines(info), ("accès",), 1)
        ],
        [" ".join(lines(page.parent[marker])) for marker in address_markers[:1]],
        [texts[0] for texts in paragraphs if texts and len(texts[0]) > 8],
        [
            line
            for line in location_lines
            if len(line) > 5 and "prendre rdv" not in line.lower()
        ],
        [
            line
            for line in address_lines
            if len(line) > 8
            and _looks_like_address(line, "rue bd avenue quartier boulevard")
        ],
    ]
    address, rule_no = next(
        ((matches[0], i) for i, matches in enumerate(candidates, 1) if any(matches)),
        (None, None),
    )
    map_urls = [
        link.get("href")
        for link in find(root, "a")
        if "/maps?q=" in link.get("href", "")
    ]
    latitude, longitude = (
        re.findall(r"q=([0-9.-]+),([0-9.-]+)", "".join(map_urls[:1])) or [(None, None)]
    )[0]
    return {
        "adresse_complete": address,
        "rule_no": rule_no,
        "latitude": latitude,
        "longitude": longitude,
    }


def profile_links(html: str | None) -> set[str]:
    return {
        _absolute_url(link, "b")
        for link in hrefs(html)
        if "/dr-" in link and "/medecin/" in link
    }


def profile_id(url: str | None) -> str | None:
    _, hyphen, suffix = (url or "").rstrip("/").rpartition("-")
    return suffix if hyphen and suffix.isdecimal() else None


def parse_profile_record(url: str, html: str | None) -> dict:
    root = Page(html).root
    segments = url.partition("/medecin/")[2].split("/")[:-1]
    labels_by_depth = {
        depth: segment.replace("-", " ").title()
        for depth, segment in enumerate(segments, start=2)
    }
    for link in reversed(find(root, "a")):
        if "/medecin/" in link.get("href", "") and words(link):
            labels_by_depth[
                link.get("href").partition("?")[0].rstrip("/").count("/")
            ] = words(link)
    spans = [
        re.sub("[0-9]{5} ?", "", words(span))
        for span in find(root, "span.profile__adr")
    ]
    return {
        "nom_professionnel": "".join(
            words(heading).title() for heading in find(root, "h1")[:1]
        ),
        "specialite": labels_by_depth.get(2, ""),
        "ville": labels_by_depth.get(3, ""),
        "adresse_complete": ", ".join(
            filter(None, (without(span, "maroc", True).strip(" ,") for span in spans))
        ),
    }


def parse_listing_cards(html: str | None) -> list[dict]:
    page, cards = Page(html), []

    def add_card(link: Element, addresses: list[str], featured: bool) -> None:
        address = (
            without("".join(addresses[:1]), "maroc", whole_word=True).strip(" ,")
            or UNSPECIFIED
        )
        card = dict(
            card_no=len(cards) + 1,
            featured=featured,
            nom_professionnel=words(link),
            adresse_complete=address,
        )
        cards.append({**card, "profile_url": _absolute_url(link.get("href", ""), "c")})

    for container in find(page.root, "div.result-search-item-profession"):
        for link in container.findall(".//h2//a")[:1]:
            add_card(
                link,
                [
                    words(p)
                    for p in container.findall(".//p[@itemprop='streetAddress']")
                ],
                featured=True,
            )
    for heading in find(page.root, "h2"):
        for link in find(heading, "a")[:1]:
            if words(link) not in ["", *(card["nom_professionnel"] for card in cards)]:
                texts = [
                    text
                    for text in map(words, find(page.parent[heading], "p"))
                    if len(text) > 10
                ]
                add_card(
                    link,
                    [
                        text
                        for text in texts
                        if _looks_like_address(text, "rue bd av lot hay quartier imm")
                    ],
                    featured=False,
                )
    return cards


def site_a_cards(data_dir: str) -> list[dict]:
    """Return all cards that have a name, in crawl order, with defaults for missing fields."""

    def sort_key(capture: dict) -> tuple:
        page_no = number_after(capture["url"], "/page/")
        return float("inf") if page_no is None else page_no, capture["capture_id"]

    defaults = {
        "nom_professionnel": None,
        "profile_url": "",
        "specialite": "Généraliste",
        "ville": UNSPECIFIED,
    }
    return [
        {
            "capture_id": capture["capture_id"],
            **{name: card[name] or default for name, default in defaults.items()},
        }
        for capture in sorted(fetched(data_dir, "a", "listing"), key=sort_key)
        for card in search_cards(capture["html"])
    ]


def site_a_listings(data_dir: str) -> list[dict]:
    return list(
        {
            card["nom_professionnel"]: card for card in reversed(site_a_cards(data_dir))
        }.values()
    )


def latest_profiles(data_dir: str) -> dict[str, dict]:
    captures = fetched(data_dir, "a", "profile")
    return {
        row["url"]: {"capture_id": row["capture_id"], **profile(row["html"])}
        for row in captures
    }


def site_a_deep_listings(data_dir: str) -> list[dict]:
    profiles = latest_profiles(data_dir)
    rows = site_a_listings(data_dir)
    for row in rows:
        matched_profile = profiles.get(row["profile_url"], {})
        row.update(
            {
                name: matched_profile.get(name) or ""
                for name in ("adresse_complete", "latitude", "longitude")
            }
        )
        del row["capture_id"]
    return rows


def site_b_listings(data_dir: str) -> list[dict]:
    links = {
        link
        for capture in fetched(data_dir, "b", "listing")
        for link in profile_links(capture["html"])
    }
    latest_by_url = {
        capture["url"]: capture
        for capture in fetched(data_dir, "b", "profile")
        if capture["url"] in links
    }
    return [
        {
            "profile_url": url,
            "capture_id": capture["capture_id"],
            **parse_profile_record(url, capture["html"]),
        }
        for url, capture in latest_by_url.items()
    ]


def site_c_listings(data_dir: str) -> list[dict]:
    terms = sorted(load(data_dir, "crawl_terms"), key=lambda term: term["seq_no"])
    captures_by_path, listings_by_key = {}, {}
    for capture in fetched(data_dir, "c", "listing"):
        page = (
            number_after(capture["url"], "page=") or 1,
            capture["capture_id"],
            capture["html"],
        )
        captures_by_path.setdefault(urlsplit(capture["url"]).path, []).append(page)
    for specialty in (term for term in terms if term["axis"] == "specialty"):
        for slug in (term["slug"] for term in terms if term["axis"] == "town"):
            term_fields = {
                "specialite": specialty["label"],
                "ville": slug.replace("-", " ").title(),
            }
            for *_, html in sorted(
                captures_by_path.get(f"/liens/{specialty['slug']}/{slug}.php", [])
            ):
                for card in parse_listing_cards(html):
                    del card["card_no"], card["featured"]
                    listings_by_key.setdefault(
                        (card["nom_professionnel"].lower(), slug),
                        {**card, **term_fields},
                    )
    return list(listings_by_key.values())
