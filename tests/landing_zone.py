"""Helpers for building on-disk landing zones with synthetic test records."""

import os
from datetime import date, timedelta
from pathlib import Path

from tests.made_up import (
    LANDED_HEADER,
    MIDNIGHT,
    to_csv_lines,
    to_landed_record,
    make_payment,
)

FIFTH, SIXTH = date(2025, 1, 5), date(2025, 1, 6)


def write_landing_file(
    root: Path, day: date, filename: str, lines: list[str], days_late: int = 0
) -> Path:
    path = root / f"transactions_{day:%d%m%Y}" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    mtime = (MIDNIGHT + (day - FIFTH) + timedelta(days_late)).timestamp()
    os.utime(path, (mtime, mtime))
    return path


def records(*user_ids, header=LANDED_HEADER, **overrides) -> list[str]:
    return to_csv_lines(
        header,
        [
            to_landed_record(make_payment(user_id=user_id)) | overrides
            for user_id in user_ids
        ],
    )


def list_csv_files(root: str | Path) -> list[Path]:
    return sorted(Path(str(root).removeprefix("file:")).glob("trans*/*.csv"))
