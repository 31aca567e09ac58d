"""Edge-case input tables. All values are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from tests.support.tables import DEFAULT_TICKET, at
from ticketmill.schemas import TICKET_FIELDS

SENTENCE = "Water is pooling under the sink in the third floor kitchen again"

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "\t",
    "\xa0 ",
    "None",
    "N/A",
    "TKT-SYNTH-0001",
    " T-1",
    "t-1",
    "T" * 31,
]

_TIMES = [
    *(
        None,
        "",
        "N/A",
        "2024",
        "soon",
        "02/30/2025",
        "2024-13-01",
        "0000-01-01",
        "1-foo-2024",
    ),
    *(
        "2024-03-10 24:00",
        "2024-03-10 10:00:60",
        "3/10/2024 13:00 PM",
        "2024-03-10  9:00",
    ),
    *(
        "2024-03-10 02:30",
        "2024-11-03T01:30:00.25-04:00",
        "13/02/2025 12:05 am",
        "1730000000",
    ),
    *(
        " 7-FEB-2025 3:04:05 PM\xa0",
        "1970-01-01",
        "2099-12-31 23:59:59",
        "10/1/2024",
        "2025-01-01",
    ),
]
EDGE_CASE_VALUES = {
    "created_at": _TIMES,
    "resolved_at": _TIMES,
    "category": [
        *(
            None,
            "",
            " ",
            "???",
            "N/A",
            "None",
            "DELETE ME",
            " test ",
            "A/C",
            "access",
            "water",
        ),
        *(
            "plumbing",
            "plumbng",
            "plumbin",
            "Plumbong ",
            "plmubing",
            "parking",
            "lift",
            "lifts",
        ),
        *(
            "el\0ec",
            "fontanería",
            "x" * 50,
            "x" * 51,
            " " + "y" * 50,
            SENTENCE,
            "sink or wifi",
        ),
    ],
    "priority": [
        None,
        "",
        "CRIT",
        "urgent!!!",
        "urgent",
        " lo\t",
        "Normal",
        "hi",
        "P2",
        "NaN",
    ],
    "status": [
        None,
        "",
        "\t",
        "Open",
        "open",
        " CLOSED ",
        "resolved",
        "Unknown",
        "???",
        "N/A",
    ],
    "building": [
        None,
        "",
        "unknown",
        "Unknown",
        "ALL",
        " Annex",
        "annex",
        "Hall 🏢",
        "B" * 51,
    ],
    "description": [
        *(
            None,
            "",
            " ",
            "see notes",
            "n" * 19,
            "n" * 20,
            "a|b",
            "mail me: a.b@site.example",
        ),
        *(
            'said "no", twice\nand left',
            "line\r\nbreak",
            "lone\rreturn",
            "back\\slash\\",
            "#hash",
        ),
        *(
            "it\xe2\x80\x99s \xe2\x80\x9cfine\xe2\x80\x9d",
            "\xe2\x80\0\x99 \xe2\x80\nx \xe2\x80",
        ),
        *("\xe2€” stays", "Air-Handler leak, sink LEAK; air  handler", "leak " * 4000),
    ],
    "submitted_by": [
        *(
            None,
            "",
            "ADMIN",
            " test ",
            "y. brel",
            "Y. Brel ",
            "ysa o'brel-tavik",
            "3rd shift",
        ),
        *(
            "É. Tavik",
            "émi tavik",
            "Élo Tavik",
            "emi tavik",
            "q. nobody",
            "solo",
            "N" * 51,
        ),
    ],
    "assigned_to": [
        None,
        "",
        "N/A",
        "Night Crew ",
        "night crew",
        "Pipes, Ltd",
        "V" * 51,
    ],
    "resolution_notes": [None, "", "None", " done ", "\0", "\u3000fixed\u2028"],
    "cost": [
        *(
            None,
            "",
            "TBD",
            "-1",
            "-0",
            "-0.001",
            "0",
            "$$ 5",
            "1,200",
            "1e3",
            "1E-2",
            "inf",
            "1_0",
        ),
        *(
            "5.",
            ".5",
            "+7",
            "0.005",
            "2.675",
            "99999.99",
            "9999999999.994",
            "9999999999.995",
        ),
    ],
    "sla_hours": [
        None,
        "",
        "-1",
        "0",
        "0.5",
        "999.5",
        "24.9",
        " 4 ",
        "1e1",
        "2147483647",
        "3e9",
    ],
}

_DELIVERY_TIMES = [
    *(
        "2024-03-10 02:30",
        "2024-03-10 02:30:00.5",
        "2024-06-04",
        "2024-12-31 23:59:59.999999",
    ),
    *("2025-01-01", "2025-04-08 12:00", "2025-06-25", "2025-06-28 23:00", "2025-06-29"),
    *("2025-06-30 06:00", "2025-07-01 23:59", "2025-07-02"),
]
_FILE_NAMES = ["a.csv", "B.csv", "_hidden.csv", "sub/dir: ü 100%+*.csv", "x__y.gz", ""]

_ANSWERS = [
    {"raw": "A/C", "canonical": "HVAC", "confidence": 0.9},
    {"raw": "A/C", "canonical": "Electrical", "confidence": 1},
    {"raw": "water", "canonical": "Plumbing", "confidence": 0.5},
    {"raw": "water", "canonical": "Plumbing", "confidence": 0.49},
    {"raw": "parking", "canonical": "Cars", "confidence": 7e-1},
    {"raw": "plumbng", "canonical": "Plumbing", "confidence": "0.9"},
    {"raw": "???", "canonical": None, "confidence": 0.9},
    {"raw": "lift", "canonical": "", "confidence": 0.9},
    {"raw": "lifts", "canonical": 3, "confidence": True},
    {"raw": 5, "canonical": "General", "confidence": 0.8},
    {"Raw": "access", "canonical": "Security"},
    {"rule_name": "trim_ü", "model_name": "gold.x", "nested": {"list": [1, 2.5, None]}},
    *({}, "text", 7, None, ["A/C"]),
]


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate the edge-case tables deterministically from a fixed seed."""
    rng = Random(7)
    raw_tickets = _raw_tickets(rng)
    return {
        "raw_tickets": raw_tickets,
        "ticket_files": _ticket_files(rng, raw_tickets),
        "ticket_changes": _ticket_changes(rng),
        "category_labels": _category_labels(rng),
        "model_calls": _model_calls(rng),
        "agent_proposals": _agent_proposals(rng),
        "proposal_reviews": _proposal_reviews(rng),
        "stage_runs": _stage_runs(rng),
        "rule_log": _rule_log(rng),
        "submitter_aliases": [
            {"spelling": "y. brel", "full_name": "Ysa McBrel"},
            {"spelling": "admin", "full_name": "Not A Person"},
        ],
        "taxonomy_terms": _taxonomy_terms(),
        "model_prices": [
            {"model": "big", "price_in": 2.5, "price_out": 10.0},
            {"model": "tiny", "price_in": 0.1234567, "price_out": 0.0},
        ],
    }


def _ticket(rng: Random, before: datetime) -> dict:
    """Generate a ticket predating ``before``; each field is an edge case with probability 1/3."""
    created = before.replace(microsecond=0) - timedelta(
        hours=rng.choice([2, 26, 200, 400, 900])
    )
    duration = timedelta(
        seconds=rng.choice([-3600, -10, 18, 54, 7200, 86410, 86460, 500_000])
    )
    ticket = DEFAULT_TICKET | {
        "created_at": str(created),
        "resolved_at": str(created + duration),
    }
    return {
        name: rng.choice(EDGE_CASE_VALUES[name]) if rng.random() < 1 / 3 else value
        for name, value in ticket.items()
    }


def _ticket_id(rng: Random) -> str | None:
    return rng.choice(
        ["T-HOT", rng.choice(EDGE_CASE_IDS), *[f"T-{rng.randrange(900)}"] * 4]
    )


def _raw_tickets(rng: Random) -> list[dict]:
    times = [at(rng.choice(_DELIVERY_TIMES)) for _ in range(900)]
    rows = [
        {"ticket_id": _ticket_id(rng), "delivered_at": time} | _ticket(rng, time)
        for time in times
    ]
    rows += [rng.choice(rows) | {"delivered_at": rng.choice(times)} for _ in range(90)]
    null_row = dict.fromkeys(TICKET_FIELDS)
    header_row = {name: name for name in TICKET_FIELDS}
    rows += [
        rows[0] | null_row,
        rows[0] | header_row,
        *_hash_collision_records(),
        *_monthly_breaches(),
    ]
    rng.shuffle(rows)
    return [
        row | {"source_file": rng.choice(_FILE_NAMES), "record_no": 3 * index - 50}
        for index, row in enumerate(rows)
    ]


def _hash_collision_records() -> list[dict]:
    """Build pairs of distinct records with the same hash; deduplication keeps the earlier one."""
    colliding_pairs = [
        ({"ticket_id": "None"}, {"ticket_id": None}),
        (
            {"ticket_id": "\n|x", "created_at": "y"},
            {"ticket_id": "\n", "created_at": "x|y"},
        ),
        (
            {"ticket_id": "T-TWIN", "description": "a|b", "submitted_by": "test"},
            {"ticket_id": "T-TWIN", "description": "a", "submitted_by": "b|test"},
        ),
    ]
    return [
        DEFAULT_TICKET | overrides | {"delivered_at": at(day)}
        for pair in colliding_pairs
        for overrides, day in zip(pair, ["2024-01-01", "2024-01-02"], strict=True)
    ]


def _monthly_breaches() -> list[dict]:
    """Build tickets for a building with monthly SLA breaches (one gap) and a building with none."""
    months = ["2023-10", "2023-11", "2023-12", "2024-01", "2024-03", "2024-04"]
    return [
        DEFAULT_TICKET
        | {"ticket_id": f"{building}-{month}", "building": building, "priority": "crit"}
        | {"created_at": f"{month}-10", "resolved_at": f"{month}-{day}"}
        | {"delivered_at": at("2024-06-04")}
        for month in months
        for building, day in [("Slow House", 20), ("Quick House", 10)]
    ]


def _ticket_files(rng: Random, raw_tickets: list[dict]) -> list[dict]:
    headers = [
        *[list(TICKET_FIELDS)] * 3,
        list(reversed(TICKET_FIELDS)),
        list(TICKET_FIELDS[:-1]),
        ["_seq", *TICKET_FIELDS],
        [*TICKET_FIELDS, "floor no", "reopened", "Cost"],
    ]
    extra_columns = {
        "_seq": ["1", "2", " 3 ", "9223372036854775808"],
        "floor no": ["-2", "+4", "NA"],
        "reopened": ["TRUE", "false", ""],
        "Cost": ["1.5", "2e3", "1e999"],
    }
    tickets = rng.sample(raw_tickets, 10)
    tickets += [
        {"ticket_id": f"U-{n}"} | _ticket(rng, at("2025-01-01")) for n in range(30)
    ]

    def make_csv() -> str:
        header = rng.choice(headers)
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n", "\n\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
        writer.writerow(header)
        for ticket in rng.choices(tickets, k=rng.randrange(6)):
            row = ticket | {
                name: rng.choice(values) for name, values in extra_columns.items()
            }
            fields = [row[name] for name in header]
            writer.writerow(rng.choice([*[fields] * 10, fields[:4], [*fields, ""]]))
        return rng.choice(["", "\ufeff"]) + buffer.getvalue().rstrip(
            rng.choice(["", "\r\n"])
        )

    contents = [
        "",
        "\ufeff",
        "\n\r\n",
        'a,,b\n""\n1,2,3',
        *(make_csv() for _ in range(60)),
    ]
    return [
        {
            "file_name": f"{index}{rng.choice(_FILE_NAMES)}",
            "delivered_at": at(rng.choice(_DELIVERY_TIMES)),
            "content": text,
        }
        for index, text in enumerate(contents)
    ]


def _ticket_changes(rng: Random) -> list[dict]:
    def make_change(change_id: int) -> dict:
        changed_at = at("2024-12-28") + timedelta(hours=4 * rng.randrange(40))
        image = _ticket(rng, changed_at) | {
            "status": rng.choice(EDGE_CASE_VALUES["status"])
        }
        return {
            "change_id": change_id,
            "ticket_id": rng.choice(
                ["T-HOT", *EDGE_CASE_IDS[1:], *(f"T-{n}" for n in range(70))]
            ),
            "op": rng.choice("IIUUUUDX"),
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(days=rng.choice([0, 0, 1, 20])),
            "image": rng.choice([*[image] * 9, None]),
        }

    changes = [make_change(change_id) for change_id in rng.sample(range(-50, 950), 450)]
    changes = [change | {"ticket_id": "T-HOT"} for change in changes[:150]] + changes[
        150:
    ]
    return changes + rng.choices(changes, k=60)


def _category_labels(rng: Random) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "raw_value": rng.choice(EDGE_CASE_VALUES["category"][1:]),
            "true_category": rng.choice([None, "HVAC", "Plumbing", "Plumbing", "None"]),
        }
        for label_id in rng.sample(range(999), 150)
    ]


def _model_calls(rng: Random) -> list[dict]:
    def make_response() -> str | None:
        payload = {key: rng.choices(_ANSWERS, k=rng.randrange(6)) for key in list_keys}
        text = json.dumps(payload, indent=rng.choice([None, 1]))
        malformed = [
            None,
            "",
            "Sorry.",
            text[:-1],
            f"```json\n{text}\n```",
            f"{text} ok",
            text + text,
        ]
        wrong_schema = [
            "null",
            "[1]",
            '"text"',
            '{"mappings": {"a": "b"}}',
            '{"rules": "[1]"}',
        ]
        return rng.choice(
            [*[f" {text}\n"] * 20, *malformed, f"{text}]", f"{text},1", *wrong_schema]
        )

    list_keys = ["mappings", "rules", "models"]
    agents = [
        "semantic_classifier",
        "semantic_classifier",
        "data_quality",
        "gold_design",
        "ALL",
    ]
    return [
        {
            "call_id": call_id,
            "agent_name": rng.choice(agents),
            "action": rng.choice([None, "ask"]),
            "model": rng.choice([None, "unknown", "big", "BIG", "tiny"]),
            "tokens_in": rng.choice([None, 0, 1, 10, -1, 4321, 10**12]),
            "tokens_out": rng.choice([None, 0, 0, 7, 250]),
            "latency_ms": rng.choice([None, -5, 0, 999, 1000, rng.randrange(9000)]),
            "created_at": rng.choice([None, *map(at, _DELIVERY_TIMES)]),
            "response": make_response(),
        }
        for call_id in rng.sample(range(-20, 999), 250)
    ]


def _agent_proposals(rng: Random) -> list[dict]:
    def make_proposal(proposal_id: int) -> dict:
        return {
            "proposal_id": proposal_id,
            "agent_name": rng.choice(
                ["semantic_classifier", "semantic_classifier", "other"]
            ),
            "proposal_type": rng.choice(
                ["category_mapping", "category_mapping", "gold_model"]
            ),
            "proposal": json.dumps({"mappings": rng.sample(_ANSWERS, len(_ANSWERS))}),
            "status": rng.choice([None, "PENDING", "APPROVED", "REJECTED", "approved"]),
            "created_at": rng.choice([None, at("2025-01-01"), at("2099-01-01")]),
            "reviewed_at": rng.choice([None, at("2025-02-02")]),
            "reviewer_notes": rng.choice([None, "old note"]),
        }

    malformed = make_proposal(-1) | {
        "proposal": "{",
        "proposal_type": "gold_model",
        "status": "APPROVED",
    }
    return [malformed, *map(make_proposal, range(60))]


def _proposal_reviews(rng: Random) -> list[dict]:
    reviews = [
        {
            "review_id": review_id,
            "proposal_id": rng.choice([3, 99, rng.randrange(70), rng.randrange(70)]),
            "decision": rng.choice(
                [None, "APPROVED", "APPROVED", "REJECTED", "approved"]
            ),
            "reviewed_at": at(f"2025-02-0{rng.randint(1, 3)}"),
            "reviewer_notes": rng.choice([None, "new note"]),
        }
        for review_id in range(150)
    ]
    return reviews + rng.choices(reviews, k=20)


def _stage_runs(rng: Random) -> list[dict]:
    def make_run(run_id: int) -> dict:
        started_at = at("2024-03-10") + timedelta(minutes=7.001 * rng.randrange(60))
        duration = timedelta(seconds=rng.choice([-1.5, 60, 1800, 1800.000001]))
        return {
            "run_id": run_id,
            "site": rng.choice(["main", "main", "main", "Main", ""]),
            "stage": rng.choice(["bronze", "bronze", "silver", "gold", "Gold"]),
            "started_at": started_at,
            "finished_at": rng.choice(
                [None, started_at + duration, started_at + duration]
            ),
            "rows_in": rng.choice([None, 0, 80, 100, 100, 120, 121, 10**17]),
            "rows_out": rng.choice([None, 90, 100, 100]),
            "rows_dropped": rng.choice([None, 0, 10]),
            "rows_deduped": rng.choice([None, 0]),
            "status": rng.choice(
                [None, "RUNNING", "failed", *["SUCCESS", "FAILED"] * 4]
            ),
        }

    return [make_run(run_id) for run_id in rng.sample(range(400), 300)]


def _rule_log(rng: Random) -> list[dict]:
    edges = [(f"step_{n}", f"step_{n + 1}") for n in range(20)]
    edges += [
        ("step_12", "step_3"),
        ("step_5", "step_5"),
        ("step_2", "step_9"),
        ("", "Step_1"),
    ]
    edges += [(f"file_{n}", "step_0") for n in range(10)]
    rules = [
        None,
        "other",
        "raw_ingestion",
        "raw_ingestion",
        "clean_sla",
        "sla_aggregation",
    ]
    return [
        {
            "run_id": rng.choice([None, 7, *[rng.randrange(420)] * 4]),
            "source_table": source,
            "target_table": target,
            "rule_name": rng.choice(rules),
        }
        for source, target in edges * 25
    ]


def _taxonomy_terms() -> list[dict]:
    terms = [
        *[
            ("sink", "Plumbing"),
            ("WiFi", "IT/Network"),
            ("air handler", "HVAC"),
            ("leak", "HVAC"),
        ],
        *[
            ("leak", "Plumbing"),
            ("a/c", "HVAC"),
            ("?!", "General"),
            ("fontanería", "Plumbing"),
        ],
        *[("lift", "Elevator"), ("air", "Weather"), ("starts here", "General")],
    ]
    return [
        {"term_id": 50 - index, "term": term, "category": category}
        for index, (term, category) in enumerate(terms)
    ]
