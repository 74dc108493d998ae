"""A small synthetic study that covers the edge cases found in real input files."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PLACENTA_SAMPLES = [f"placenta_{number}" for number in (*range(1, 10), 100)]
SAMPLES = [
    *PLACENTA_SAMPLES,
    "Placenta_1",
    "liver_1",
    "liver_2",
    "liver_rep1",
    "heart",
    "heart_1",
    "fetal_liver_1",
    "skin_fetal_1",
    "œsophage_1",
    'a.b, "c"/`d`_1',
]
# Unlike sample names in rows or in a matrix file, column names cannot differ only in case.
ATLAS_COLUMNS = [
    sample.replace("Placenta_1", "Placenta_0") for sample in reversed(SAMPLES)
]
REGIONS = [
    *(
        (chrom, start, start + 200)
        for chrom in ("chr1", "chr10", "chr2")
        for start in (900, 2100, 3301)
    ),
    ("chr1", 0, 0),
    ("chr1", 950, 1000),
    ("chr1", 1100, 1100),
    ("chr1", 1100, 1300),
    ("chr2", 9990, 10010),
    ("chr2", 319_000, 319_100),
    ("chr2", 321_000, 321_100),
    ("chr2", 326_000, 326_100),
    ("chr3", 0, 2**52),
    ("chr3", 1_000_000, 1_200_000),
    ("chrX", 100, 300),
    ("HLA-A", 10, 20),
    ("Chr1", 900, 1100),
]
INVALID_INTERVALS = [
    (None, 1, 2),
    ("chr1", None, 950),
    ("chr1", 950, None),
    ("chr1", -1, 990),
    ("chr1", 990, 950),
]
EDGE_CASE_RATES = [None, math.nan, math.inf, -math.inf]

# Synthetic, deliberately malformed text input.
HEADER_LINES = [
    "",
    "\r",
    "# note",
    "track name=x",
    "browser hide all",
    "tracking\t1\t2\t0.5",
]
EDGE_CASE_INTERVALS = [
    "chrom\tstart\tend",
    "chr1\t9.5e2\t951.0",
    "chr1\t +950 \t0951",
    "chr1\t-0\t0",
    "chr1\t950.5\t951",
    "chr1\t951\t950",
    "chr1\t-1\t950",
    "chr1\tNA\t950",
    "NA\t950\t951",
    "\t950\t951",
    " chr1\t950\t951",
    "chr3\t5\t9007199254740992",
    "chr3\t5\t1e16",
    "chr1\t٩٥٠\t951",
    "chr1 950 951",
    "chr1\t950",
]
EDGE_CASE_NUMBERS = [
    *("", "NA", "#N/A N/A", "-1.#IND", "nan"),
    *(".5", "5.", " 8.6E-01 ", "-3", "+1e+0"),
    *(
        "na",
        " NA",
        "0,75",
        "1d",
        "0x1p3",
        "Infinity",
        "1e999",
        ".",
        "1e",
        "1_0",
        "0.5\r\r",
        "1\r1",
    ),
]


def write_awkward_study(study_dir: Path) -> None:
    """Write every table of the study to ``study_dir`` as Parquet."""
    rng = random.Random(7)
    string = pa.string()
    int64 = pa.int64()
    float64 = pa.float64()
    timestamp = pa.timestamp("us")
    region_fields = {"chrom": string, "region_start": int64, "region_end": int64}
    site_fields = {
        "sample_id": string,
        "chrom": string,
        "site_start": int64,
        "site_end": int64,
    }
    count_fields = {"meth_count": int64, "unmeth_count": int64}
    line_fields = {"line_no": int64, "line_text": string}
    sheet_fields = {
        "sheet_row": int64,
        "sheet_name": string,
        "sample_id": string,
        "bedgraph_file_path": string,
    }
    call_fields = {
        "call_id": int64,
        **site_fields,
        **count_fields,
        "called_at": timestamp,
        "sent_at": timestamp,
    }
    tables = {
        "sample_sheets": (sheet_fields, _make_sheet_rows()),
        "dmr_regions": (
            {**region_fields, "extra": pa.list_(string)},
            _make_region_rows(),
        ),
        "site_calls": (
            {**site_fields, "meth_rate": float64, **count_fields},
            _make_site_rows(rng),
        ),
        "bedgraph_lines": ({"file_path": string, **line_fields}, _make_site_lines(rng)),
        "bed_lines": (line_fields, _make_bed_lines()),
        "overlap_lines": (
            {"file_path": string, "layout": string, **line_fields},
            _make_matched_lines(),
        ),
        "rate_records": (
            {"file_path": string, **region_fields, "meth_rate": float64},
            _make_rate_records(rng),
        ),
        "atlas_matrix": (
            {**region_fields, **dict.fromkeys(ATLAS_COLUMNS, float64)},
            _make_atlas_rows(rng),
        ),
        "call_feed": (call_fields, _calls(rng)),
    }
    study_dir.mkdir(parents=True)
    for name, (fields, rows) in tables.items():
        rng.shuffle(rows)
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(fields))
        pq.write_table(table, study_dir / f"{name}.parquet")


def _random_rate(rng: random.Random, sample: str, region_index: int) -> float:
    """Draw a rate; regions cycle through high in placenta, low in placenta and high in liver."""
    is_placenta = sample in PLACENTA_SAMPLES
    is_high = (is_placenta, is_placenta, not is_placenta, sample.startswith("liver"))[
        region_index % 4
    ]
    return round(abs(is_high - rng.uniform(0, 0.08)), 6)


def _random_cell(rng: random.Random, sample: str, region_index: int) -> float | None:
    return (
        _random_rate(rng, sample, region_index)
        if rng.random() > 0.05
        else rng.choice(EDGE_CASE_RATES)
    )


def _make_sheet_rows() -> list[tuple]:
    rows = [
        ("cohort", "liver_1", None),
        ("cohort", "", "/c/x"),
        ("cohort", None, "/c/y"),
    ]
    cohort = [*SAMPLES[::-1], "no_data_1", "off_1"]
    rows += [("cohort", name, f"/c/{i}") for i, name in enumerate(cohort)]
    rows += [("cohort", "heart", "/c/again")]
    delivery_paths = {
        "liver_1": "/d/a b",
        "œ_1": "/d/six",
        "copy": "/d/six",
        "none": "/d/0",
        "off": "/d/off",
    }
    rows += [("delivery", name, path) for name, path in delivery_paths.items()]
    rows += [
        ("rates", name, f"/r/{name}") for name in ["new_1", "absent_1", *SAMPLES[7:]]
    ]
    rows += [("rates", "twin_1", "/r/liver_1"), ("rates", "liver_1", "/r/heart")]
    rows += [("draft", name, "/x") for name in ("END", "a", "A", "a ", "É", "é")]
    rows += [("draft", "Start", "")]
    return [(3 * i, *row) for i, row in enumerate(rows)]


def _make_region_rows() -> list[tuple]:
    extras = [[], ["name", "", '"q"', "a\\b"], None]
    intervals = [
        *REGIONS,
        *REGIONS[:2],
        REGIONS[0],
        ("chr4", 5, 50),
        *INVALID_INTERVALS,
    ]
    return [(*interval, extras[i % 3]) for i, interval in enumerate(intervals)]


def _make_site_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for sample in [*SAMPLES, "unlisted_1"]:
        for region_index, (chrom, start, _) in enumerate(REGIONS):
            for position in range(start + 5, start + 9) if rng.random() > 0.06 else ():
                rate, coverage = _random_rate(rng, sample, region_index), rng.choice(
                    [7, 10, 40, 90]
                )
                meth_count = round(rate * coverage)
                rows.append(
                    (
                        sample,
                        chrom,
                        position,
                        position + 1,
                        rate,
                        meth_count,
                        coverage - meth_count,
                    )
                )
    edge_case_intervals = [
        ("chr1", 899, 900),
        ("chr1", 900, 900),
        ("chr1", 0, 0),
        ("chr1", 1, 2),
        ("chr1", 1101, 1101),
        ("chr2", 10_000, 10_000),
        ("chr2", 1000, 330_000),
        ("chr10", 0, 70_000_000),
        ("chr3", 2**51, 2**51 + 1),
        ("chr1 ", 950, 951),
        *INVALID_INTERVALS,
    ]
    rows += [("heart", *interval, 0.5, 5, 5) for interval in edge_case_intervals]
    rows += [("liver_2", "chrX", 200, 201, rate, None, 4) for rate in EDGE_CASE_RATES]
    rows += [("no_rates_1", "chr1", 960, 961, math.nan, 0, 0)]
    rows += [("no_rates_1", "chr2", 960, 961, None, -1, None)]
    rows += [
        ("off_1", "1", 950, 951, 80.0, 8, 2),
        ("only_invalid_1", None, 1, 2, 0.5, 1, 1),
    ]
    rows += [
        ("constant_1", "chr1", start, start + 1, 0.1, 1, 9)
        for start in (905, 905, 905, 906, 907)
    ]
    return rows + rng.sample(rows, 40)


def _make_site_lines(rng: random.Random) -> list[tuple]:
    def make_valid_lines() -> list[str]:
        return [
            f"{chrom}\t{start}\t{start + 2}\t{rng.random():.3f}"
            for chrom, start, _ in REGIONS
        ]

    edge_case_lines = [f"{interval}\t0.25" for interval in EDGE_CASE_INTERVALS]
    edge_case_lines += [f"chr2\t950\t951\t{number}" for number in EDGE_CASE_NUMBERS]
    six_column_lines = [
        f"{line}\t3\t1\r" for line in make_valid_lines() + edge_case_lines
    ]
    six_column_lines += [
        f"chr10\t950\t951\t1\t2\t{number}" for number in EDGE_CASE_NUMBERS
    ]
    files = {
        "/d/a b": [
            *HEADER_LINES,
            *make_valid_lines(),
            *edge_case_lines,
            *edge_case_lines[:3],
        ],
        "/d/six": six_column_lines,
        "/d/off": ["1\t950\t951\t0.5"],
        "/d/unlisted": make_valid_lines(),
    }
    return [
        (path, 2 * i, line)
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _make_bed_lines() -> list[tuple]:
    suffixes = ["", "\r", "\t", '\tname\t\t"q"\tNA\r']
    valid_lines = [
        f"{c}\t{start}\t{end}{suffixes[i % 4]}"
        for i, (c, start, end) in enumerate(REGIONS[2:])
    ]
    return list(
        enumerate(
            [
                *HEADER_LINES,
                *valid_lines,
                valid_lines[0],
                "chr1\t901\t1100",
                *EDGE_CASE_INTERVALS,
            ]
        )
    )


def _make_matched_lines() -> list[tuple]:
    files = {}
    for layout, counts in (("rate", ""), ("count", "\t3\t1")):
        lines = [
            f"chr1\t950\t951\t0.25{counts}\t{interval}\tname"
            for interval in EDGE_CASE_INTERVALS
        ]
        for i, number in enumerate(EDGE_CASE_NUMBERS):
            values = f"junk\t{number}\t0" if counts else number
            lines += [f"NA\t1\t2\t{values}\tchr2\t{i}\t99"]
            lines += [f"x\t{number}\t2\t1{counts}\tchr3\t{i}\t99\r"]
        files[f"/m/{layout}", layout] = [*HEADER_LINES, *lines, *lines[:4]]
        files[f"/m/{layout} junk", layout] = ["junk"]
    return [
        (*file_key, i, line)
        for file_key, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _make_rate_records(rng: random.Random) -> list[tuple]:
    rows = [
        (f"/r/{sample}", *interval, _random_cell(rng, sample, i))
        for sample in [*SAMPLES[7:], "unlisted"]
        for i, interval in enumerate([*REGIONS, ("chr1", 901, 1100), ("chr5", 1, 2)])
        if rng.random() > 0.05
    ]
    return [*rows, *rng.sample(rows, 20), ("/r/new_1", "chr1", 1100, 900, 0.5)]


def _make_atlas_rows(rng: random.Random) -> list[tuple]:
    def random_rates(region_index: int) -> list[float | None]:
        return [_random_cell(rng, sample, region_index) for sample in reversed(SAMPLES)]

    def rates_by_group(
        placenta: float | None, other: float | None
    ) -> list[float | None]:
        return [
            placenta if sample in PLACENTA_SAMPLES else other
            for sample in reversed(SAMPLES)
        ]

    rows = [(*interval, *random_rates(i)) for i, interval in enumerate(REGIONS)]
    rates_with_one_non_placenta = [0.0, *rates_by_group(1.0, None)[1:]]
    edge_cases = [
        rates_by_group(None, None),
        rates_by_group(1.0, None),
        rates_with_one_non_placenta,
        rates_by_group(0.9, 0.1),
        rates_by_group(0.1, 0.1),
        *[rates_by_group(0.0, 0.95)] * 4,
    ]
    rows += [
        ("chr5", 100 * i, 100 * i + 50, *values) for i, values in enumerate(edge_cases)
    ]
    rows += [
        ("chrY", 0, 9, *rates_by_group(80.0, -0.5)),
        ("chr1", -5, 950, *random_rates(0)),
    ]
    return rows + rows[:3]


def _calls(rng: random.Random) -> list[tuple]:
    # The timestamps span the hour skipped at the start of US daylight saving time.
    start_time = datetime(2025, 3, 8, 22)
    intervals = [
        (chrom, start, start + rng.choice([0, 1])) for chrom, start, _ in REGIONS
    ]
    delays = [-5, 0.25, 3600, 3600.000001, 130_000]
    rows = []
    for call_id in range(600):
        called_at = start_time + timedelta(minutes=30 * rng.randrange(14))
        rows.append(
            (
                call_id,
                rng.choice(["placenta_1", "placenta_1", "œsophage_1", "new_1"]),
                *rng.choice(intervals + INVALID_INTERVALS),
                *(rng.choice([None, -1, 0, 3, 9, 15]) for _ in range(2)),
                called_at if rng.random() > 0.05 else None,
                called_at + timedelta(seconds=rng.choice(delays)),
            )
        )
    return rows + rng.choices(rows, k=80)
