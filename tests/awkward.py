"""Small synthetic test tables with nulls, ties, orphan records, skewed keys and malformed text."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from cytoloom.schema import POPULATIONS, SHEET_COLUMNS, TIME

EDGE_CASE_IDS = [
    "",
    " ",
    " u1",
    "U1",
    "é",
    'a,"b"',
    "#1",
    "two\nlines",
    "\\",
    "NULL",
    "\U0001f9ea",
    "\uffee",
]
EDGE_CASE_INTEGERS = [
    " 7 ",
    "+7",
    "007",
    "-1",
    "\u20037\u3000",
    "\x1c7\x1f",
    "7\t",
    "-0",
]
NON_INTEGERS = ["1.0", "1e3", "NA", "1_000", "\u0667", "1 2", "-", "+-7"]
NON_INTEGERS += ["\x017", "7\x7f", "\u200b7", "9" * 20, "7L", "7."]
BLANKS = [None, "", " ", "\xa0\t"]
START = datetime(2024, 1, 30, 22, tzinfo=UTC)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    subjects = [
        {"subject_id": subject_id, **_random_attributes(rng)}
        for subject_id in [*EDGE_CASE_IDS, *(f"u{n}" for n in range(150))]
    ]
    subject_ids = (
        [subject["subject_id"] for subject in subjects[:-5]]
        + ["u7"] * 70
        + ["nobody"] * 3
    )
    samples = [
        {
            "sample_id": sample_id,
            "subject_id": rng.choice(subject_ids),
            **_random_visit(rng),
        }
        for sample_id in [*EDGE_CASE_IDS, *(f"s{n}" for n in range(700))]
    ]
    counted_sample_ids = [sample["sample_id"] for sample in samples[:-8]] + [
        "lost",
        "n3",
    ]
    # PBMC samples get no failed runs (zero total count), since a single one would null out the main comparison.
    pbmc_sample_ids = {
        sample["sample_id"] for sample in samples if sample["sample_type"] == "PBMC"
    }
    cell_counts = [
        {"sample_id": sample_id, "population": population, "count": count}
        for sample_id in counted_sample_ids
        for population, count in _random_panel(
            rng, may_fail=sample_id not in pbmc_sample_ids
        ).items()
    ]
    return {
        "subjects": subjects,
        "samples": samples,
        "cell_counts": cell_counts,
        "sheet_rows": _make_sheet_rows(rng),
        "sheet_files": _make_sheet_files(rng),
        "count_readings": _make_readings(rng),
        "cohorts": [
            dict(
                zip(
                    (
                        "cohort_id",
                        "condition",
                        "treatment",
                        "sample_type",
                        "baseline_time",
                    ),
                    definition,
                )
            )
            for definition in [
                (1, "melanoma", "miraclib", "PBMC", 0),
                (2, None, None, None, None),
                (3, "melanoma", None, "WB", 7),
                (4, None, "placebo", "PBMC", 0),
                (5, "myeloma", None, None, 0),
                (6, "", None, None, 0),
            ]
        ],
    }


def _biased_choice(rng: random.Random, default, *alternatives):
    return default if rng.random() < 0.75 else rng.choice(alternatives)


def _random_attributes(rng: random.Random) -> dict:
    return {
        "project": _biased_choice(
            rng, rng.choice(["P1", "P2"]), "P3", "P4", "p1", "", None
        ),
        "condition": _biased_choice(
            rng,
            "melanoma",
            "healthy",
            "healthy",
            "healthy",
            "glioma",
            'note, "x"\r\n',
            "",
            None,
        ),
        "age": _biased_choice(rng, rng.randrange(30, 70), -1, 0, 999, None),
        "sex": _biased_choice(rng, rng.choice("FM"), "F", "M", "male", None),
        "treatment": _biased_choice(
            rng, "miraclib", "placebo", "placebo", "none", None
        ),
        "response": _biased_choice(
            rng, rng.choice(["yes", "no"]), "yes", "no", "Yes", "NA", None
        ),
    }


def _random_visit(rng: random.Random) -> dict:
    return {
        "sample_type": _biased_choice(
            rng, "PBMC", "WB", "WB", "WB", "tumor", "pbmc", None
        ),
        TIME: _biased_choice(rng, rng.choice([0, 0, 7, 14]), -7, 9, 28, 84, None),
    }


def _random_panel(rng: random.Random, may_fail: bool) -> dict[str, int]:
    populations = [name for name in POPULATIONS if rng.random() < 0.97] + [
        "dendritic_cell"
    ] * (rng.random() < 0.1)
    low, high = rng.choice(
        [(100, 9000), (100, 9000), (0, 3), (-1, 4), (-2, 0), (200, 200), (0, 0)]
    )
    panel = {name: rng.randint(low, high) for name in populations}
    return panel if may_fail or sum(panel.values()) else _random_panel(rng, may_fail)


def _random_record(
    rng: random.Random, sample_id: str | None, fault_rate: float
) -> dict:
    low, high = rng.choice([(100, 9000), (100, 9000), (1, 3), (300, 301)])
    typed_record = {
        **_random_attributes(rng),
        **_random_visit(rng),
        **{name: rng.randint(low, high) for name in POPULATIONS},
    }
    if typed_record["sample_type"] == "tumor":
        typed_record |= dict.fromkeys(POPULATIONS, 0)
    record = {
        name: (
            rng.choice(BLANKS)
            if value is None
            else _biased_choice(rng, "", " ", "\xa0") + str(value)
        )
        for name, value in typed_record.items()
    }
    record |= {
        "subject": _biased_choice(
            rng, f"u{rng.randrange(100, 260)}", *["u7"] * 40, *EDGE_CASE_IDS
        ),
        "sample": sample_id,
    }
    if rng.random() < 0.2:
        record[rng.choice(POPULATIONS)] = rng.choice(EDGE_CASE_INTEGERS)
    if rng.random() < fault_rate:
        record[rng.choice(["subject", "age", TIME, *POPULATIONS])] = rng.choice(
            [*NON_INTEGERS, *BLANKS]
        )
    return record


def _make_sheet_rows(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-50, 5000), 900):
        new_id = f"n{rng.randrange(1500)}"
        existing_id = f"s{rng.randrange(700)}"
        sample_id = _biased_choice(
            rng, new_id, existing_id, "", "n3", rng.choice([None, *EDGE_CASE_IDS])
        )
        record = (
            rng.choice(rows)
            if rows and rng.random() < 0.05
            else _random_record(rng, sample_id, fault_rate=0.2)
        )
        exported_at = _biased_choice(
            rng,
            START + timedelta(hours=rng.randrange(100)),
            START + timedelta(days=70),
            None,
        )
        rows.append(
            {
                **record,
                "row_id": row_id,
                "source_file": f"run-{row_id % 7}.csv",
                "exported_at": exported_at,
            }
        )
    return rows


def _make_sheet_files(rng: random.Random) -> list[dict]:
    contents = [
        "",
        ",".join(SHEET_COLUMNS),
        "sample,notes\r\n\r\n",
        "sample\n \n",
        'sample\n""',
    ]
    for _ in range(30):
        header = rng.sample([*SHEET_COLUMNS, "notes"], 16)[rng.random() < 0.15 :]
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        duplicate_columns = ["age"] * (rng.random() < 0.2)
        writer.writerow(duplicate_columns + header)
        for _ in range(rng.randrange(1, 15)):
            record = _random_record(
                rng,
                _biased_choice(rng, f"f{rng.randrange(400)}", *EDGE_CASE_IDS),
                fault_rate=0.03,
            )
            fields = ["shadowed"] * len(duplicate_columns) + [
                record.get(name, 'said "no",\r\n\ntwice') for name in header
            ]
            writer.writerow(
                fields[:9]
                if rng.random() < 0.02
                else fields + ["surplus"] * (rng.random() < 0.1)
            )
            buffer.write(_biased_choice(rng, "", "\n", "\r\n"))
        contents.append(
            _biased_choice(rng, buffer.getvalue(), buffer.getvalue().rstrip("\r\n"))
        )
    contents.append(contents[-1])
    return [
        {"file_id": 3 * n - 7, "file_name": "upload.csv", "content": text}
        for n, text in enumerate(contents)
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    readings = [
        {
            "reading_id": reading_id,
            "sample_id": _biased_choice(
                rng,
                f"s{rng.randrange(640, 710)}",
                *["s5"] * 12,
                "lost",
                None,
                *EDGE_CASE_IDS,
            ),
            "population": _biased_choice(
                rng, rng.choice(POPULATIONS), *POPULATIONS, "γδ_t_cell", "b_cell ", None
            ),
            "count": _biased_choice(rng, rng.randrange(4), -1, 200, 5000, None),
            "measured_at": _biased_choice(
                rng, START + timedelta(days=rng.randrange(3)), None
            ),
            "received_at": START + timedelta(minutes=rng.randrange(9000)),
        }
        for reading_id in rng.sample(range(2000), 600)
    ]
    return readings + rng.sample(readings, 40)
