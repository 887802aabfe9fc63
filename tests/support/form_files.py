"""Reference implementation that reads form files sequentially with Python's csv module."""

import csv
import io
import os
import re
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from tests.support.rows import read_rows


def parse_date(text: str | None) -> date | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text or "", re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text).date()
    except ValueError:
        return None


def parse_csv(body: str) -> list[list[str]]:
    return [
        row for row in csv.reader(io.StringIO(body.lstrip("\ufeff"), newline="")) if row
    ]


@dataclass
class StoredFile:
    key: str
    modified_at: datetime
    header: list[str]
    records: list[dict[str, str]]

    @property
    def is_form(self) -> bool:
        has_form_prefix = re.match("[^/]*/clean-form", self.key) is not None
        return has_form_prefix and ".csv" in self.key and "-repeat" not in self.key

    @property
    def fid(self) -> str:
        return os.path.splitext(self.key.split("/")[-1])[0]

    @property
    def bad_dates(self) -> int | None:
        if "todays_date" not in self.header:
            return None
        date_strings = [record["todays_date"] for record in self.records]
        return sum(
            text not in ("", "NA") and not parse_date(text) for text in date_strings
        )


def read_stored_files(data_dir: str) -> list[StoredFile]:
    files = []
    for row in read_rows(data_dir, "form_files"):
        header, *csv_rows = parse_csv(row["body"]) or [[]]
        records = [dict(zip(header, csv_row)) for csv_row in csv_rows]
        files.append(StoredFile(row["object_key"], row["modified_at"], header, records))
    return files


def expected_digest(data_dir: str) -> list[tuple]:
    """Return the expected form digest rows for 2023-11-30, in rank order within each site."""
    rows = []
    for file in read_stored_files(data_dir):
        if file.is_form and file.bad_dates == 0:
            dates = [parse_date(record["todays_date"]) for record in file.records]
            recent_count = sum(day >= date(2023, 11, 24) for day in dates if day)
            today_count = dates.count(date(2023, 11, 30))
            if recent_count:
                rows.append(
                    (
                        file.key,
                        file.key.split("/")[0],
                        file.fid,
                        len(dates),
                        today_count,
                        recent_count,
                    )
                )
    rank_by_site, ranked_rows = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[5], row[0])):
        rank_by_site[row[1]] += 1
        ranked_rows.append((*row, rank_by_site[row[1]]))
    return ranked_rows


def read_csv_folder(csv_dir: Path) -> list[dict[str, str]]:
    """Read the records from all part files of a CSV dataset written by Spark."""
    records = []
    for part_file in csv_dir.glob("part-*"):
        header, *csv_rows = parse_csv(part_file.read_bytes().decode())
        records += [dict(zip(header, csv_row, strict=True)) for csv_row in csv_rows]
    return records
