"""A random site, made up for the tests and deliberately full of faults.

Its values come from small ranges, so that ties, shared numbers, boundary times, nulls and
repeated rows meet in every combination. One patient holds a third of the visits.
"""

from datetime import datetime, timedelta
from random import Random

from caregauge.questionnaire import CHECKLISTS, PROBLEMS, get_checklist_problems
from caregauge.sources.schemas import SOURCE_TABLES
from tests.records import CLINIC_RECORD, Records, at

WALK_IN = 1
TICK = timedelta(microseconds=1)
# Period boundaries and the two daylight saving time transitions in the test time zone.
BOUNDARY_DATES = [
    "2015-01-01",
    "2015-03-08",
    "2015-07-01",
    "2015-09-24",
    "2015-10-01",
    "2015-11-01",
    "2016-01-01",
]
SCORES = [
    *map(str, range(11)),
    "9",
    "10",
    "",
    "  ",
    "07",
    "+5",
    " 3 ",
    "-1",
    "-0",
    "11",
    "7/10",
    "five",
    "Yes",
    "\t4",
]
SCORES += [
    "5\n",
    "٣",
    "4.0",
    "2147483647",
    "2147483648",
    "00000000000000000009",
    "pain",
]
YES_NO = [
    "Yes",
    "Yes",
    "No",
    "No",
    "YES ",
    "no",
    " Yes",
    "1",
    "0",
    "2",
    "-1",
    "",
    "Unknown",
    "+1",
]
COMMENTS = [
    "none",
    "none",
    "None",
    "",
    " ",
    "NULL",
    "\\N",
    'says "fine",\r\nthen\\',
    "é\u0301 😀\ttired\n",
    "aching",
]
DOCUMENT_NAMES = [CLINIC_RECORD] * 5 + [
    CLINIC_RECORD.upper() + "  ",
    " " + CLINIC_RECORD,
    "Nursing Note",
]


def _random_admit_time(rng: Random) -> datetime:
    if rng.random() < 0.7:
        day = at(rng.choice(BOUNDARY_DATES)) + timedelta(
            days=rng.choice([0, 0, 0, 1, -1, 44, 45, 46, 47, -45, -46])
        )
    else:
        day = at("2014-11-01") + timedelta(days=rng.randrange(450))
    hours = rng.choice([0, 0, 0, 2.5, 9, 9, 9.25, 9.5, 10])
    return day + timedelta(hours=hours) + rng.choice([0, 0, 0, 0, 1, -1]) * TICK


def _add_document(records: Records, visit: dict, rng: Random) -> None:
    def sample(values: list, max_count: int) -> list:
        return rng.choices(values, k=rng.choice([1, 1, rng.randint(0, max_count)]))

    answers = {
        "score": sample(SCORES, 3),
        "attested": sample(YES_NO, 3),
        "declined": sample(YES_NO, 3),
    }
    answers |= {
        "comment": sample(COMMENTS, 2),
        "pain_scale": sample(SCORES, 1),
        "Score": ["5"],
    }
    for item in CHECKLISTS:
        labels = [problem.label for problem in get_checklist_problems(item)[-5:]]
        dirty_labels = [
            labels[0].upper() + " ",
            " " + labels[1],
            "other",
            rng.choice(PROBLEMS).label,
        ]
        answers[item] = sample(labels * 2 + dirty_labels, 5)
    delay = timedelta(hours=rng.choice([0, 0, 1, 1, 15, 24, 72, 80, -30, 1080, 2000]))
    delay += rng.choice([0, 0, 1]) * TICK
    records.document(
        visit,
        document_name=rng.choice(DOCUMENT_NAMES),
        created_ts=visit["admit_ts"] + delay,
        arc_type=rng.choice([0, 0, 0, 0, 0, 1, 99]),
        **{
            item: values
            for item, values in answers.items()
            if rng.random() < (0.6 if item == "score" else 0.3)
        },
    )


def _corrupt_rows(rows: list[dict], primary_key: str | None, rng: Random) -> None:
    """Replace random fields with nulls, other rows' values or orphan IDs, then add duplicates and shuffle in place."""
    for row in rows:
        for column in row:
            if column != primary_key and rng.random() < 0.04:
                row[column] = rng.choice(
                    [
                        None,
                        rng.choice(rows)[column],
                        -7 if column.endswith("_id") else None,
                    ]
                )
    rows += rng.choices(rows, k=len(rows) // 12)
    rng.shuffle(rows)


def generate_dirty_records(seed: int, num_visits: int = 600) -> Records:
    rng, records = Random(seed), Records()
    records.rows["audited_clinics"] += [{"location_id": 9}]
    records.rows["locations"] += [{"location_id": 2, "name": "L2"}]
    records.rows["location_labels"] += [
        {"location_id": location_id, "display_name": name}
        for location_id, name in [
            (4, None),
            (3, ""),
            (6, "MULTISPECIALTY CLINIC "),
            (5, "Étage 2/3: 50%"),
        ]
    ]
    records.rows["services"] += [
        {"service_id": 10, "group_code": "sur ", "subgroup_code": "ent"}
    ]
    records.rows["service_groups"] += [
        {"code": "oth", "description": None},
        {"code": None, "description": "Medicine"},
    ]
    for _ in range(num_visits):
        patient_id = (
            WALK_IN if rng.random() < 1 / 3 else rng.randrange(2, num_visits // 6)
        )
        visit = records.visit(
            patient_id,
            admit_ts=_random_admit_time(rng),
            visit_number=f"V{rng.randrange(num_visits * 5)}",
            provider_name=rng.choice(
                ["Provider 1", "Provider 2", "provider 2", "O'Étoile, Zoë"]
            ),
            location_id=rng.choice(
                [1, 1, 1, patient_id % 6 + 1, patient_id % 6 + 1, rng.randint(1, 9)]
            ),
            service_id=rng.choice([9, 9, rng.randint(0, 11)]),
            type_code=rng.choice(["Outpatient"] * 10 + ["OUTPATIENT ", "Inpatient"]),
            visit_status=rng.choice(["DSC"] * 12 + ["", "CAN", "can "]),
            arc_type=rng.choice([0, 0, 0, 1, 99]),
        )
        if patient_id != WALK_IN and rng.random() < 0.08:
            visit["mrn"] = rng.choice(
                [f"M{patient_id + 1}", f"M{patient_id + 1}", "", " "]
            )
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2, 3])):
            rng_state = rng.getstate()
            _add_document(records, visit, rng)
            if rng.random() < 0.1:
                duplicate_rng = Random()
                duplicate_rng.setstate(rng_state)
                _add_document(records, visit, duplicate_rng)
    for table in (
        "visits",
        "clinical_documents",
        "observation_entries",
        "list_values",
        "text_observations",
    ):
        primary_key = (
            None if table == "list_values" else next(iter(SOURCE_TABLES[table]))
        )
        _corrupt_rows(records.rows[table], primary_key, rng)
    return records
