"""File formats for output tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

# The spreadsheet limit of 1,048,576 rows, minus one for the header.
_MAX_SPREADSHEET_ROWS = 1_048_575


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


def delimited_text_format(delimiter: str = ",") -> FileFormat:
    """Return a spreadsheet-compatible UTF-8 CSV format with a header that round-trips losslessly.

    Null is written as an empty field and the empty string as ``""``. Values may span lines, which
    makes files non-splittable on read, so each file is capped at the spreadsheet row limit.
    """
    common_options = {
        "header": True,
        "sep": delimiter,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Strings equal to ``nullValue`` are read as null even if quoted, so use a sentinel that never matches.
    read_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return FileFormat(
        "csv",
        {**common_options, "maxRecordsPerFile": _MAX_SPREADSHEET_ROWS},
        common_options | read_options,
    )
