"""Seeded, fully synthetic tables covering the edge-case values the sources allow."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from cagewatch.rule.alerts import CASE_HASH
from cagewatch.rule.windows import AMOUNT, COUNT, END, START
from cagewatch.sources.specs import EXTRACT_FIELDS, TRANSACTIONS
from tests.builders import (
    TICKET_ISSUED,
    TICKET_PAID,
    VOID,
    case_hash,
    day,
    noon,
    run_request,
    version,
)

HOUSE_ACCOUNT = 0

_PATRONS = [HOUSE_ACCOUNT] * 20 + [None, None, -3, 2**62, *range(1, 37)]
_PROPERTIES = ["NORTH", "NORTH", "north", "Süd/Ost=1", ""]
_AMOUNTS = [
    None,
    "-60",
    "0",
    "10",
    "40",
    "45",
    "49.99",
    "50",
    "80",
    "80",
    "80.01",
    "175",
    "700",
]
_NAMES = [None, "", "  ", "Ada", "ada", ' "Zoë" \\ ', "\U0001f3b0", "Ａ"]
_REFERENCES = [None, " ", "MANUAL", "é", "É"]
_TYPE_IDS = [None, 99, *range(1, 10), *[TICKET_PAID] * 5, *[TICKET_ISSUED] * 3]

# Triggers an alert whose case already appears twice in the stored cases.
_ALREADY_FILED_TRANSACTION = version(2_000, 60, 2, "700")


def _make_feed(rng: Random) -> list[dict]:
    versions = {}
    for _ in range(1_800):
        transid = 7 if rng.random() < 0.1 else rng.randrange(-5, 700)
        days_back = (transid // 8 + rng.choice([0, 0, 0, 1, 3])) % 30 - 5
        event_time = noon(days_back, hours=rng.choice([-12, -2, 0, 2, 4.001, 11.9999]))
        ticket = f"t{transid // 8}"
        row = version(
            transid,
            rng.choice(_PATRONS),
            days_back,
            "999999999999.99" if rng.random() < 0.005 else rng.choice(_AMOUNTS),
            dttypid=rng.choice(_TYPE_IDS),
            paperrefnum=rng.choice([*_REFERENCES, ticket, f" {ticket.upper()}"]),
            checknum=rng.choice([None, None, "007", ""]),
            transdt=rng.choice([None, datetime(2000, 1, 1), *[event_time] * 30]),
            transsource=rng.choice([None, "", "CAGE", "CAGE", "FLOOR", "FLOOR"]),
            src_property=rng.choice(_PROPERTIES),
            load_date=day(days_back - rng.choice([-2, 0, 1, 1, 1, 1, 1, 4, 15])),
        )
        versions[
            tuple(row[name] for name in (*TRANSACTIONS.key, *TRANSACTIONS.version))
        ] = row
    structuring_rows = [version(1_000 + i, 50, i % 3, "49.99") for i in range(12)]
    rows = [*versions.values(), *structuring_rows, _ALREADY_FILED_TRANSACTION]
    return rows + rng.sample(rows, 100) + rows[:1] * 40


def _make_edge_case_types() -> list[dict]:
    return [
        {"dttypid": VOID, "dttypname": "Ticket Out", "lastmoddate": noon(200)},
        {"dttypid": 8, "dttypname": "ticket out ", "lastmoddate": noon(100)},
        {"dttypid": 9, "dttypname": None, "lastmoddate": noon(100)},
        {"dttypid": 10, "dttypname": "Jackpot", "lastmoddate": noon(100)},
    ]


def _make_landing_lines(rng: Random, feed: list[dict]) -> Iterator[dict]:
    # Synthetic, deliberately malformed field values.
    malformed_values = ["", " ", "|", "1e3", "1.234", "+1", "٣", "1\n", "\t1", "9" * 19]
    malformed_values += [
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
    ]
    for row in rng.choices(feed, k=250):
        modified_at = row["lastmoddate"] + timedelta(rng.choice([-1, 0, 0, 1]))
        values = {
            **row,
            "lastmoddate": modified_at,
            "transdt": noon(0),
            "devid": rng.randrange(3),
        }
        values["transid"] += rng.choice([0, 0, 5_000])
        fields = [
            "" if values.get(name) is None else f" {values[name]}"
            for name in EXTRACT_FIELDS
        ]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
        line = rng.choice(
            [None, "", "|".join(EXTRACT_FIELDS), *["|".join(fields)] * 40]
        )
        yield {
            "src_property": row["src_property"],
            "load_date": row["load_date"],
            "raw_line": line,
        }


def _make_customers(rng: Random) -> list[dict]:
    chain = [(number, number + 1) for number in range(100, 140)]
    cycles = [(1, 2), (2, 3), (3, 4), (4, 2), (5, 5), (6, 7), (7, 6), (8, 9), (8, 100)]
    star = [(number, HOUSE_ACCOUNT) for number in range(200, 220)]
    unmerged = [
        (number, None) for number in rng.choices(_PATRONS, k=90) if number is not None
    ]
    return [
        {
            "customernumber": number,
            "merged_into": target,
            "customername": rng.choice(_NAMES),
            "lastmoddate": noon(rng.choice([50, 60])),
        }
        for number, target in chain + cycles + star + unmerged
    ]


def _make_run_requests() -> list[dict]:
    dates = [
        "2024-01-31",
        "2024-01-20",
        "2024-01-31",
        "2024-01-30",
        "1999-01-01",
        "9999-12-31",
    ]
    return [
        *[
            run_request(date_str, env_schema=schema)
            for schema in ("dbo", "uat")
            for date_str in dates
        ],
        *[
            run_request(date_str)
            for date_str in (None, "2024-02-30", "0000-01-01", "2024-1-31")
        ],
        *[
            run_request(**{name: value})
            for name in run_request()
            for value in (None, " ")
        ],
        run_request(env_schema="uomd", islookback="yes"),
        run_request(None, run_test_mode="unit_test_only"),
    ]


def _make_filed_cases(rng: Random) -> tuple[list[dict], list[dict]]:
    cases, details = [], []
    for case_id in range(-2, 90):
        ptnid = rng.choice([HOUSE_ACCOUNT, HOUSE_ACCOUNT, 1, 2, 3, 4])
        transids = [
            case_id * 2 + offset for offset in range(rng.choice([0, 2, 3, 3, 3, 3, 12]))
        ]
        transids += [-777] * (case_id % 9 == 0)
        rows = [
            {
                "case_id": case_id,
                "src_property": rng.choice(["NORTH"] * 9 + ["north"]),
                "transid": transid,
                "qualifieddebitamt": rng.choice([None, *[Decimal(100)] * 9]),
            }
            for transid in transids
        ]
        details += rows + rows[: case_id % 7 == 0]
        days_back = rng.randrange(-3, 70, 4)
        valid_hash = case_hash(f"{ptnid}20CAGE", *transids)
        cases.append(
            {
                "case_id": case_id,
                CASE_HASH: rng.choice(["f" * 64, valid_hash, valid_hash]),
                "ruleid": rng.choice(["20", "20", "20", "7"]),
                "ptnid": ptnid,
                "transsource": "CAGE",
                START: day(days_back + 6),
                END: day(days_back),
                COUNT: rng.choice([None, *[len(transids)] * 5]),
                AMOUNT: rng.choice([None, *[Decimal(100 * len(transids))] * 5]),
                "jobrunid": 1,
                "islookback": rng.choice(["0", "1", "1 "]),
                "process_date": day(days_back - 2),
            }
        )
    for case in cases[:2]:
        case[CASE_HASH] = case_hash(
            f"{_ALREADY_FILED_TRANSACTION['ptnid']}20CAGE",
            _ALREADY_FILED_TRANSACTION["transid"],
        )
    return [case for case in cases if case["case_id"] % 20 != 10], details


def _make_reviews(rng: Random) -> list[dict]:
    return [
        {
            "ptnid": ptnid,
            "review_date": day(rng.randrange(-3, 20, 2)),
            "outcome": rng.choice([None, "reported", "Reported", *["cleared"] * 4]),
        }
        for ptnid in rng.choices([*_PATRONS, 999, 999], k=80)
        if ptnid is not None
    ]
