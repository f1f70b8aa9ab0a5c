"""Row-by-row reference implementation of the Spark cleaning, merging and record linkage jobs."""

import hashlib
import unicodedata
from itertools import takewhile

from careatlas.functions.address import SPECIALTY_STEMS
from careatlas.vocabulary import LISTING_FIELDS, UNSPECIFIED
from tests.support.tables import load


def plain(text: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", text or "")
    return decomposed.translate(
        {ord(char): None for char in decomposed if unicodedata.category(char) == "Mn"}
    ).lower()


def normalize_text(text: str | None) -> str:
    return " ".join(plain(text).split())


def _is_word_char(character: str) -> bool:
    return character.isalnum() or character == "_"


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not _is_word_char(text[pos - 1])


def without(text: str, phrase: str, whole_word: bool = False) -> str:
    output_chars, pos = [], 0
    while pos < len(text):
        end = pos + len(phrase)
        has_word_boundaries = _is_word_start(text, pos) and not _is_word_char(
            text[end : end + 1]
        )
        if text[pos:end].lower() == phrase.lower() and (
            has_word_boundaries or not whole_word
        ):
            pos = end
        else:
            output_chars.append(text[pos])
            pos += 1
    return "".join(output_chars)


def standardize_town(raw_town: str | None, aliases: dict[str, str]) -> str:
    return (
        aliases.get(title_cased := raw_town.strip().title(), title_cased)
        if raw_town
        else UNSPECIFIED
    )


def extract_street(address: str | None, town: str) -> str:
    text = without(address or "", "maroc", whole_word=True)
    if town.lower() not in ("", UNSPECIFIED.lower()):
        text = without(text, town)
    suffix_start = len(text) - len(
        list(
            takewhile(
                lambda c: _is_word_char(c) or c.isspace() or c in ",/-", reversed(text)
            )
        )
    )
    stem_positions = (
        pos
        for pos in range(suffix_start, len(text))
        if text[pos : pos + 20].lower().startswith(tuple(SPECIALTY_STEMS))
    )
    text = text[: next(stem_positions, None)]
    while text and (text[-1].isspace() or text[-1] in ",.-"):
        text = text[:-1]
    parts = text.strip().split(",")
    if len(parts) > 1 and len(parts[-1].strip()) == 5 and parts[-1].strip().isdecimal():
        parts = ",".join(parts[:-1]).strip().split(",")
    output_parts, just_dropped = [], False
    for index, part in enumerate(parts):
        just_dropped = (
            0 < index < len(parts) - 1 and not part.strip() and not just_dropped
        )
        output_parts += [] if just_dropped else [part]
    return ",".join(output_parts).strip(" ,") or UNSPECIFIED


def _is_latin(character: str) -> bool:
    return (character.isascii() and character.isalpha()) or "À" <= character <= "Ÿ"


def _iter_keyword_matches(text: str, keywords: tuple[str, ...]):
    """Yield each keyword that is followed by whitespace and a letter, with the text starting at that letter."""
    for pos in filter(lambda pos: _is_word_start(text, pos), range(len(text))):
        for keyword in keywords:
            end = pos + len(keyword)
            if (
                text[pos:end].lower() == keyword
                and text[end : end + 1].isspace()
                and _is_latin(text[end:].lstrip()[:1])
            ):
                yield keyword, text[end:].lstrip()


def district(address: str | None, rules: list[dict]) -> tuple[str, int]:
    if address not in (None, UNSPECIFIED):
        for _, rest in _iter_keyword_matches(
            address, ("quartier.", "quartier", "q.", "q")
        ):
            name = "".join(
                takewhile(lambda c: _is_latin(c) or c.isspace() or c == "-", rest[:21])
            )
            if len(name) >= 3:
                return name.strip().title(), 1
        normalized = plain(address)
        matches = [
            rule
            for rule in rules
            if any(
                pattern is not None and pattern in normalized
                for pattern in rule["patterns"]
            )
        ]
        if matches:
            return min((rule["priority"], rule["quartier"]) for rule in matches)[1], 2
        for keyword, rest in _iter_keyword_matches(
            address, ("hay", "cité", "cite", "sidi", "lotissement")
        ):
            candidate = "".join(takewhile(lambda c: _is_latin(c) or c.isspace(), rest))
            next_char = rest[len(candidate) : len(candidate) + 1]
            if (
                len(candidate) >= 3
                and len(candidate.strip()) <= 21
                and (next_char in ("", ",", "/") or next_char.isdecimal())
            ):
                return f"{keyword} {candidate}".strip().title(), 3
    return "Autre/Inconnu", 4


def _classify_family(specialty: str, families: list[dict]) -> str:
    matches = [
        family
        for family in families
        if any(keyword in specialty.lower() for keyword in family["keywords"])
    ]
    first = specialty.partition(",")[0].strip()
    return (
        min((family["priority"], family["famille"]) for family in matches)[1]
        if matches
        else first[:1].upper() + first[1:].lower()
    )


def _parse_coordinate(text: str | None) -> float | None:
    try:
        return (
            float(text)
            if text and set(text.strip()) <= set("0123456789+-.eE")
            else None
        )
    except ValueError:
        return None


def cleaned(rows: list[dict], data_dir: str) -> list[dict]:
    """Clean raw rows and deduplicate them by name and town. ``rows`` must be in order of precedence."""
    aliases = {row["variante"]: row["ville"] for row in load(data_dir, "town_aliases")}
    rules = load(data_dir, "district_rules")
    families = load(data_dir, "specialty_families")
    rows_by_key = {}
    for row in rows:
        name = (
            row["nom_professionnel"].strip().title()
            if row["nom_professionnel"]
            else None
        )
        town = standardize_town(row["ville"], aliases)
        specialty = (row["specialite"] or "Généraliste").strip()
        address = extract_street(row["adresse_complete"], town)
        latitude = _parse_coordinate(row["latitude"])
        longitude = _parse_coordinate(row["longitude"])
        in_bounds = (latitude is None or 27 <= latitude <= 36) and (
            longitude is None or -14 <= longitude <= -1
        )
        clean_row = {
            "row_id": row["row_id"],
            "doctor_id": (
                None if name is None else hashlib.sha256(name.encode()).hexdigest()[:16]
            ),
            "nom_professionnel": name,
            "profile_url": row["profile_url"] or None,
            "specialite": specialty,
            "specialite_clean": _classify_family(specialty, families),
            "ville": town,
            "quartier_clean": district(address, rules)[0],
            "adresse_complete": address,
            "latitude": latitude if in_bounds else None,
            "longitude": longitude if in_bounds else None,
            "source": row.get("source", "a"),
        }
        rows_by_key.setdefault(
            f"{normalize_text(name).replace(' ', '')}_{town.upper()}", clean_row
        )
    return list(rows_by_key.values())


def raw_rows(data_dir: str) -> list[dict]:
    """Union the three listing tables, ordered by site and ``row_id``, with nulls replaced by ``''``."""
    rows = []
    for site in "abc":
        for row in sorted(
            load(data_dir, f"listings_{site}"), key=lambda row: row["row_id"]
        ):
            row.setdefault("adresse_complete", row.get("adresse_brute"))
            fields = {name: row.get(name) or "" for name in LISTING_FIELDS}
            rows.append({"site": site, "row_id": row["row_id"], **fields})
    return rows


def merge_key(row: dict) -> str:
    return f"{normalize_text(row['nom_professionnel'])}_{normalize_text(row['ville'])}"


def connected_components(edges: list[tuple]) -> list[set]:
    """Return the vertex set of each connected component, using depth-first search."""
    adjacency, components = {}, []
    for left, right in edges:
        adjacency.setdefault(left, []).append(right)
        adjacency.setdefault(right, []).append(left)
    while adjacency:
        stack, visited = [next(iter(adjacency))], set()
        while stack:
            visited.add(vertex := stack.pop())
            stack += adjacency.pop(vertex, [])
        components.append(visited)
    return components
