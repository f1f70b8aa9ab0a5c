"""Fault injection: crash a job at a chosen point to simulate a node failure."""

from contextlib import contextmanager
from unittest.mock import patch

from careatlas.sources.files import Files


class SimulatedCrash(Exception):
    """The simulated stop."""


@contextmanager
def crash_before_marker(marker: str):
    """Raise ``SimulatedCrash`` just before writing a marker file or report whose path contains ``marker``."""
    original_write_json = Files.write_json

    def failing_write_json(files: Files, path: str, record) -> None:
        if marker in path:
            raise SimulatedCrash(f"simulated stop before {path}")
        original_write_json(files, path, record)

    with patch.object(Files, "write_json", failing_write_json):
        yield
