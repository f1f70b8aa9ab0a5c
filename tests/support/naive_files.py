"""Reference implementation that parses landed files one at a time with the standard library's CSV reader."""

import csv
import io
from collections import Counter

from careatlas.vocabulary import LISTING_FIELDS
from tests.support.awkward import BOM
from tests.support.tables import load


def _parse_records(content: str | None) -> list[list[str] | None]:
    """Parse CSV content into records. A final record with an unclosed quote is returned as None."""
    records = []
    try:
        records += filter(
            None,
            csv.reader(
                io.StringIO((content or "").removeprefix(BOM), newline=""), strict=True
            ),
        )
    except csv.Error:
        records.append(None)
    return records


def parse_files(data_dir: str) -> list[dict]:
    """Deduplicate files by ``file_id`` and parse them.

    Each file gains a delivery count (``deliveries``), its header columns (``names``), its valid rows (``good``)
    and its rejected rows (``bad``).
    """
    delivery_counts = Counter(row["file_id"] for row in load(data_dir, "csv_files"))
    files = list({row["file_id"]: row for row in load(data_dir, "csv_files")}.values())
    for file in files:
        header, *records = _parse_records(file["content"]) or [[]]
        file.update(
            deliveries=delivery_counts[file["file_id"]],
            names=set(header),
            good=[],
            bad=[],
        )
        for record_no, values in enumerate(
            (record for record in records if record != header), start=1
        ):
            key = {"file_id": file["file_id"], "record_no": record_no}
            if values is None:
                file["bad"].append({**key, "reason": "unclosed_quote"})
            elif len(values) != len(header):
                reason = (
                    "too_few_fields" if len(values) < len(header) else "too_many_fields"
                )
                file["bad"].append({**key, "reason": reason})
            else:
                values_by_column = dict(zip(header, values))
                values_by_column.setdefault(
                    "adresse_complete", values_by_column.get("adresse_brute", "")
                )
                fields = {
                    name: values_by_column.get(name, "") for name in LISTING_FIELDS
                }
                file["good"].append({**key, **fields, "source": file["site"]})
    return files
