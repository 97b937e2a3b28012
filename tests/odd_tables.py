"""Generate small input tables with a high proportion of edge-case values.

All records, including the malformed JSON, are synthetic.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import make_file_lines, make_location, make_accreditation

_PADDING = [" ", "\t", "\n", "\r\n", "\x1c", "\x85", "\xa0", "\N{IDEOGRAPHIC SPACE}"]
_IDS = [
    None,
    "",
    " ",
    "fac00002",
    "FAC-2",
    "fac_0003",
    "FAC 4",
    "FAC",
    "FAC0",
    "FAC--5",
    "XYZ1",
]
_IDS += [
    "FAC1234567",
    "FAC" + "9" * 25,
    'site "7", annex',
    "a\nb",
    "\N{ZERO WIDTH SPACE}FAC00001",
]
_NAMES = [
    "Elm Clinic",
    "Elm Clinics",
    "elm clinic",
    "Oak Clinic",
    "Elm Cl\xednic",
    "Oak Hospital",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "\xa0",
    "A",
    "7",
    "true",
    "[1]",
    'The "Oak", Inc.',
    "a\\b",
    "x\r\ny",
]
_EDGE_CASE_NAMES += [
    "Elm \N{HERB} Clinic",
    "\N{FULLWIDTH TILDE}",
    "\N{HERB}",
    "Annex " * 200,
]
_DATES = [
    "2025-06-01",
    "2025-07-20",
    "2025-08-09",
    "2025-08-10",
    "2025-08-14",
    "2025-08-15",
]
_DATES += [
    "2025-11-15",
    "2026-02-11",
    "2026-02-12",
    "2026-02-15",
    "2026-02-16",
    "2027-01-01",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2025",
    "2025-11",
    "2025-9-1",
    "20251115",
    "2025-02-30",
    "20250230",
]
_EDGE_CASE_DATES += [
    "2025-11-15T10:00:00Z",
    "20251115T10",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
]
_EDGE_CASE_DATES += [
    "11/15/2025",
    "+2025-11-15",
    "2025-11-150",
    "2025-1\N{FULLWIDTH DIGIT ONE}-15",
]
_SNAPSHOTS = [date(2025, 8, day) for day in (2, 8, 9, 10, 10, 11, 13, 14)]
_SNAPSHOTS += [date(2025, 6, 1), date(2025, 7, 1), date(2025, 7, 16)]
_EDGE_CASE_SNAPSHOTS = [
    None,
    None,
    date(1999, 12, 31),
    date(2025, 8, 15),
    date(2025, 9, 1),
]
_EDGE_CASE_SNAPSHOTS += [date.min, date.max]
_SERVICES = ["Dialysis", "Hospice", "Telehealth", "Burn Unit", "\xc9cho"]
_MISTYPED_VALUES = [
    5,
    -3,
    12.7,
    12.0,
    -0.5,
    1e3,
    True,
    False,
    "12",
    " 12 ",
    "12.7",
    "true",
    "",
    [],
]
_MISTYPED_VALUES += [
    {},
    20251115,
    2**63,
    [1, "a"],
    {"a": [1, None]},
    '{"state": "MI"}',
    "[{}]",
    "x",
]
_FILE_KEYS = [
    "batch/2025-08-09/feed.jsonl",
    "batch/2025-08-09/feed.jsonl.gz",
    "batch/2025-08-10/east+west 100% (2).jsonl",
    "batch/2025-08-10/a%20b[1]{x}*.jsonl.gz",
    "batch/2025-08-10/retry/feed.jsonl",
    "batch/2025-08-10/feed.jsonl",
    "batch/2025-08-10/_late.jsonl",
    "batch/2025-08-11/it's a=b/10:00~00.jsonl",
    "batch/2025-08-11/.jsonl",
    "batch/2025-08-13/FEED.JSONL",
    "batch/2025-08-13/caf\xe9.jsonl.tmp",
    "batch/2025-08-13/feed.bz2",
    "batch/2025-08-13/FEED.JSONL.GZ",
    "batch/2025-08-13/feed.jsonl._COPYING_",
    "batch/2025-08-14/feed.jsonl.old.jsonl",
    "batch/2025-8-11/feed.jsonl",
    "batch/2025-08-1x/feed.jsonl",
    "batch/2023-08-11/feed.jsonl",
    "batch/back fill/feed.jsonl",
    "batch/100%25 a=b:c/feed.jsonl",
    "batch/_caf\xe9 /feed.jsonl",
    "batch/007/feed.jsonl",
    "batch//feed.jsonl",
    "batch/loose.jsonl",
    "batch/2025-08-12",
    "manual/batch/2025-08-10/upload.jsonl",
    "top.jsonl",
]
_FIRST_LOAD = datetime(2025, 8, 10, 12, tzinfo=UTC)
_ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TestDataGenerator(seed)
    files, lines = generator.raw_files()
    records = generator.typed_files(range(40))
    corrected_keys = sorted({row["source_key"] for row in records})[::9]
    resent = [
        generator.record() | _get_lineage(row)
        for row in records
        if row["source_key"] in corrected_keys
    ]
    resent = list(
        {(row["source_key"], row["line_no"]): row for row in resent[::2]}.values()
    )
    return {
        "facility_records": records,
        "resent_records": resent + generator.typed_files([99]),
        "facility_lines": lines,
        "landed_files": files,
        "arrival_notices": generator.notices(files),
    }


def _get_lineage(row: dict) -> dict:
    return {name: row[name] for name in ("source_key", "line_no", "landed_at")}


class _TestDataGenerator(random.Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def text(self, typical_values: list, edge_cases: list):
        value = self.mostly(typical_values, edge_cases)
        if value is None or self.random() > 0.1:
            return value
        return self.choice(_PADDING) + value + self.choice(_PADDING)

    def items(self, factory, max_count: int):
        elements = [
            self.mostly([factory()], [None], 0.05)
            for _ in range(self.randint(1, max_count))
        ]
        return self.mostly([elements], [None, [], elements + elements])

    def moment(self) -> datetime:
        offset = timedelta(hours=self.randint(-60, 60))
        return _FIRST_LOAD + self.mostly(
            [offset], [timedelta(0), -_ONE_MICROSECOND, offset + _ONE_MICROSECOND], 0.3
        )

    def record(self) -> dict:
        number = self.mostly(range(2, 40), [1], 0.3)
        location = make_location(
            self.text(["MI", "MI", "OH", "DC"], [None, "", "mi", "ZZ"]),
            self.text(
                [f"{number} Elm St"],
                [None, "", f"{number ^ 1} ELM ST", f"{number},\r\n2"],
            ),
            self.text(["Elmton", "Oakby"], [None, "", "ELMTON"]),
            self.text(["49503", "49504"], [None, "", "49503-1234"]),
        )

        def generate_lab() -> dict:
            certifications = self.items(
                lambda: self.text(["LQM", "TRQ"], ["", "lqm"]), 2
            )
            return {
                "lab_name": self.text(["Serum", "Tissue"], [None, ""]),
                "certifications": certifications,
            }

        def generate_accreditation() -> dict:
            return make_accreditation(
                self.text(_DATES, _EDGE_CASE_DATES),
                self.text(["Board", "Council, Inc."], [None, "", "board"]),
                self.text([f"A-{number}"], [None, "", f"A-{number - number % 3}"]),
            )

        return {
            "facility_id": self.text([f"FAC{number:05d}"], _IDS),
            "facility_name": self.text(_NAMES, _EDGE_CASE_NAMES),
            "location": self.mostly([location], [None], 0.05),
            "employee_count": self.mostly([10, 20], [None, -1, 0, 2**40]),
            "services": self.items(lambda: self.text(_SERVICES, ["", "dialysis"]), 3),
            "labs": self.items(generate_lab, 2),
            "accreditations": self.items(generate_accreditation, 2),
            "snapshot_date": self.mostly(_SNAPSHOTS, _EDGE_CASE_SNAPSHOTS),
        }

    def typed_files(self, file_numbers) -> list[dict]:
        rows = []
        for file_number in file_numbers:
            snapshot_date = self.choice(_SNAPSHOTS)
            landed_at = self.moment()
            key = f"batch/{snapshot_date}/roster_{file_number}.jsonl" + self.choice(
                ["", "", ".gz"]
            )
            for line_no in range(1, self.randint(2, 40)):
                row = self.mostly([self.record()], rows[-3:] or [self.record()])
                row = row | self.mostly([{"snapshot_date": snapshot_date}], [{}])
                row |= {"source_key": key, "line_no": line_no, "landed_at": landed_at}
                rows += [row] * self.mostly([1], [2, 3], 0.05)
        return rows

    def mistyped(self, value):
        if self.random() < 0.03:
            return self.choice(_MISTYPED_VALUES)
        if isinstance(value, dict):
            return {
                key: self.mistyped(item)
                for key, item in value.items()
                if self.random() > 0.01
            }
        return (
            [self.mistyped(item) for item in value]
            if isinstance(value, list)
            else value
        )

    def raw_line(self) -> str:
        value = self.mistyped(self.record())
        text = json.dumps(value, default=str, ensure_ascii=self.random() < 0.5)
        mutations = [
            "",
            " ",
            "{}",
            f" {text}\t",
            text[:70],
            text[:-1],
            f"{text},",
            f"{text}] junk",
        ]
        mutations += [
            text + text,
            f"{text},{text}",
            f"[{text}]",
            text.replace('"', "'"),
            "null",
        ]
        members = [
            '"employee_count": -1',
            '"location": 1',
            '"Facility_ID": {}',
            '"n": NaN',
            "",
        ]
        mutations += [f"{{{member}, {text[1:]}" for member in members]
        mutations += [f"{text[:-1]}, {member}}}" for member in members]
        return self.mostly([text], mutations, 0.25)

    def raw_files(self) -> tuple[list[dict], list[dict]]:
        contents = {
            key: [self.raw_line() for _ in range(self.randint(3, 60))]
            for key in _FILE_KEYS
        }
        duplicate_lines = contents[_FILE_KEYS[0]]
        contents["batch/2025-08-11/again.jsonl.gz"] = [
            "",
            *duplicate_lines[:2],
            "",
            *duplicate_lines[2:],
        ]
        contents["manual/again.txt"] = duplicate_lines
        contents["batch/2025-08-11/reversed.jsonl"] = duplicate_lines[::-1]
        contents["batch/2025-08-07/empty.jsonl"] = []
        contents["batch/2025-08-06/empty.jsonl.gz"] = []
        contents["batch/2025-08-11/blank.jsonl"] = ["", ""]
        files = [
            {"source_key": key, "size_bytes": 1, "landed_at": self.moment()}
            for key in contents
        ]
        contents["manual/unlisted.jsonl"] = duplicate_lines
        lines = [
            row
            for key, texts in contents.items()
            for row in make_file_lines(key, texts)
        ]
        return files, self.sample(lines, len(lines))

    def notices(self, files: list[dict]) -> list[dict]:
        def make_entry(key):
            return {"source_key": key, "size_bytes": 1}

        rows = []
        for notice_id in range(70):
            file, other_file = self.sample(files, 2)
            entry = make_entry(file["source_key"])
            other_entry = make_entry(other_file["source_key"])
            edge_cases = [
                None,
                [],
                [None, entry],
                [make_entry(None)],
                [entry, other_entry, other_entry],
            ]
            edge_cases.append([make_entry("batch/gone.jsonl")])
            delay = timedelta(
                minutes=self.choice([0, 10, 10, 30, 40, 60, 70])
            ) + self.choice([timedelta(0), _ONE_MICROSECOND])
            notice = {"notice_id": notice_id, "sent_at": file["landed_at"] + delay}
            notice["records"] = self.mostly([[entry]], edge_cases, 0.3)
            rows += [notice] * self.mostly([1], [2, 3])
        return self.sample(rows, len(rows))
