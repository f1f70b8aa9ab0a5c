"""Build a directory of medical practitioners from web listings and measure their geographic coverage."""

from careatlas.sources.tables import AmbiguousTableError, Catalog, MissingInputError

__all__ = ["AmbiguousTableError", "Catalog", "MissingInputError"]
