"""Using the library the way an outsider would: through the command line and the files it writes."""

import csv
import io
import json
from contextlib import redirect_stdout
from pathlib import Path

from orderloom.cli import main


def command(base: Path, *arguments, status: int = 0) -> dict:
    """Run a command in the active session, and parse what it prints."""
    with redirect_stdout(io.StringIO()) as printed:
        assert main([*map(str, arguments), "--base-dir", str(base)]) == status
    return json.loads(printed.getvalue())


def read_csv_rows(folder: str) -> list[dict]:
    """The records of an export in order, as Python's own CSV reader sees them."""
    rows = []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as lines:
            rows.extend(csv.DictReader(lines))
    return rows
