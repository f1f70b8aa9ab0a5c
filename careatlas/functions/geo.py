"""Column expressions for parsing and validating coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import Text, extract_first_group, trim

# The country's bounding box in degrees. Bounds are inclusive.
BOUNDING_BOX = {"latitude": (27, 36), "longitude": (-14, -1)}

_DECIMAL_PATTERN = r"\A([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"


def parse_degrees(text: Text) -> Column:
    """Parse a decimal string as a double. Anything else is null, even ``NaN`` or ``3d``, which Spark would cast."""
    return extract_first_group(trim(text), _DECIMAL_PATTERN).try_cast("double")


def known(value: Text) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def has_coordinates() -> Column:
    """Check that neither ``latitude`` nor ``longitude`` is null or NaN."""
    return (
        F.isnotnull("latitude")
        & F.isnotnull("longitude")
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    )


def is_out_of_bounds(axis: str) -> Column:
    """Check whether ``axis`` (``latitude`` or ``longitude``) is outside the bounding box. Null returns false."""
    return F.coalesce(~F.col(axis).between(*BOUNDING_BOX[axis]), F.lit(False))


def is_outside_bounding_box() -> Column:
    """Check whether either coordinate is outside the bounding box."""
    return is_out_of_bounds("latitude") | is_out_of_bounds("longitude")
