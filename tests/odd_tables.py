"""Source tables with edge-case rows. All added values are synthetic, including the injection-style strings."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattloom.sources.schemas import SCHEMAS

# Strings that break unquoted identifiers, SQL literals, paths, case-insensitive matching or UTF-16 code unit ordering.
EDGE_CASE_STRINGS = [
    "a`b.c",
    "it's \\ ${spark.app.name}",
    "two\nlines",
    "VIDEO",
    "None",
    "～",
    "\U0001f50b",
    "_x20_",
    "",
]
EDGE_CASE_STUDIES = ["../up one", "Baseline"]

_GUIDS = ["odd'device|1", "ODD'DEVICE|1", ""]
_DAYS = [
    date(1500, 3, 1),
    date(2023, 12, 31),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(9999, 12, 31),
    None,
]
_ARRIVAL_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999_999, timezone.utc),
    datetime(2024, 1, 1, tzinfo=timezone.utc),
    datetime(2024, 2, 3, 23, 30, tzinfo=timezone.utc),
]


def write(source_dir: Path, target_dir: Path) -> Path:
    """Copy each table from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    rows_by_table = _make_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True))
            for row in rows_by_table[name]
        ]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
    return target_dir


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    rows = defaultdict(list)
    device_days = [(guid, day) for guid in [*_GUIDS, None] for day in _DAYS]
    for index, (guid, day) in enumerate(device_days):
        _add_telemetry(rows, index, guid, day)
    _add_devices(rows)
    rows["app_categories"] += [
        ("odd.exe", EDGE_CASE_STRINGS[0]),
        ("ODD.EXE", EDGE_CASE_STRINGS[1]),
        ("unsure.exe", None),
    ]
    rows["cohort"] += [
        (guid, study)
        for guid in [*_GUIDS, _GUIDS[0], None]
        for study in ["baseline", EDGE_CASE_STUDIES[0]]
    ]
    rows["cohort"].append(("silent", EDGE_CASE_STUDIES[1]))
    return rows


def _add_telemetry(
    rows: dict[str, list[tuple]], index: int, guid: str | None, day: date | None
) -> None:
    text = EDGE_CASE_STRINGS[index % len(EDGE_CASE_STRINGS)]
    arrival_time = _ARRIVAL_TIMES[index % len(_ARRIVAL_TIMES)]
    # (weight, reading) cases: normal, partly missing, weights summing to zero, and no usable readings.
    readings = [
        [(3, 20.5 + index), (1, 9.25), (1, 9.25)],
        [(1, 10.0 + index), (3, nan), (2, inf), (None, 50.0)],
        [(2, 31.0), (-2, 17.0), (0, 5.0)],
        [(4, None), (1, -inf)],
        [(None, 12.0)],
    ][index % 5]
    for weight, reading in readings:
        rows["package_power"].append((guid, day, weight, reading, arrival_time))
        rows["cpu_states"].append((guid, day, "_TOTAL", weight, reading, arrival_time))
        rows["hw_metrics"].append(
            (
                guid,
                day,
                text,
                None,
                f"TEMPERATURE {text}",
                text,
                weight,
                reading,
                arrival_time,
            )
        )
    for cpu_id in ["3\n", "٣", "1234567890", "-1", None, "15", "0999", f"{index % 3}0"]:
        rows["cpu_states"].append((guid, None, cpu_id, 1, 1.0, arrival_time))
    app_durations = [
        ("odd.exe", 1_000 * index),
        ("ODD.EXE", -7),
        ("unsure.exe", None),
        (None, 5),
        ("x" * 5_000, 1),
    ]
    for process, duration in app_durations:
        rows["app_usage"].append(
            (guid, text if duration else None, day, process, duration, arrival_time)
        )
    category, subcategory = [(text, None), (None, text), (None, None), (text, text)][
        index % 4
    ]
    rows["web_visits"] += [
        (guid, day, text, category, subcategory, duration, arrival_time)
        for duration in (index, index, None, -3)
    ]


def _add_devices(rows: dict[str, list[tuple]]) -> None:
    numeric_strings = ["-1", "1e3", " 8", "8\n", "٨", "08", "8.", None, "N/A"]
    ages = [
        "n/a",
        None,
        "6+ years",
        "7 years",
        "0-1 year ",
        "Unknown",
        "",
        "1-2 years",
        "N/A",
    ]
    guids = [
        *_GUIDS,
        *[f"idle{i}" for i in range(len(EDGE_CASE_STRINGS) - len(_GUIDS))],
    ]
    for index, (guid, text, number, age) in enumerate(
        zip(guids, EDGE_CASE_STRINGS, numeric_strings, ages, strict=True)
    ):
        suffix, screen = f"{text}Core", f"x{number}x"
        attributes = (
            text,
            None,
            number,
            text.upper(),
            number,
            age,
            "n/a",
            "N/A",
            suffix,
            screen,
            text,
            text,
        )
        rows["sysinfo"].append((guid, *attributes))
        update_row = (
            index,
            [_GUIDS[0], "new device"][index % 2],
            f"new {text}",
            *attributes[1:],
            _ARRIVAL_TIMES[index % 3],
        )
        rows["sysinfo_updates"] += [update_row, update_row]
