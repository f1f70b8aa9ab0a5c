"""Column expressions for parsing the source sites' URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import Text, extract_first_group, title_case
from careatlas.vocabulary import SITE_ORIGINS


def to_absolute_url(href: Column, site: str) -> Column:
    """Prefix a relative link with the origin of ``site``. Absolute URLs are unchanged."""
    return F.concat(
        F.when(href.startswith("http"), "").otherwise(SITE_ORIGINS[site]), href
    )


def strip_query_string(url: Text) -> Column:
    return F.substring_index(url, "?", 1)


def depth(href: Text) -> Column:
    """Count the slashes before the query string, ignoring trailing slashes."""
    return F.regexp_count(F.rtrim(strip_query_string(href), F.lit("/")), F.lit("/"))


def profile_id(url: Text) -> Column:
    """Extract the trailing digits after a hyphen in a profile URL as a string, or null if there are none."""
    return extract_first_group(url, r"(?U)-(\d++)/*+\z")


def extract_number_after(url: Text, prefix: str) -> Column:
    """Extract the integer that follows ``prefix``, such as ``page=``, or null if there is none."""
    return extract_first_group(url, rf"\Q{prefix}\E([0-9]+)").try_cast("bigint")


def slug_to_label(slug: Text) -> Column:
    """Convert a URL slug to a display name: ``port-bleu`` becomes ``Port Bleu``."""
    return title_case(F.translate(slug, "-", " "))
