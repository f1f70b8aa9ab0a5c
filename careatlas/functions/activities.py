"""Column expressions for a practitioner's comma-separated list of declared activities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import Text

# Shorter list items are stray letters, not activities.
MIN_ACTIVITY_LENGTH = 3

# Matches one trimmed list item of at least the minimum length.
_ACTIVITY_PATTERN = rf"(?U)[^,\s][^,]{{{MIN_ACTIVITY_LENGTH - 2},}}[^,\s]"


def count_activities(activities: Text) -> Column:
    """Count the activities in the list, including duplicates."""
    return F.regexp_count(activities, F.lit(_ACTIVITY_PATTERN))


def has_activity(activities: Text) -> Column:
    """Check whether the list contains at least one activity."""
    return F.regexp_like(activities, F.lit(_ACTIVITY_PATTERN))
