"""Generate small random tables of edge cases that still satisfy the tables' data contracts.

All data is synthetic, including the deliberately malformed dates, JSON and names.
Values are sampled from small pools, so ties, duplicates and boundary values are common.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from fieldlake.sources.tables import SCHEMAS
from tests.support.rows import parse_timestamp, write_tables

BAD_DATES = [
    *["", "NA", "2023-02-30", "31/10/2023"],
    *["2023-1-5", " 2023-11-01", "2023-11-01\n", "2023"],
]
EDGE_CASE_STRINGS = [
    *[
        "",
        "NA",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
    ],
    *["back\\slash\\", "ñandú", "🌧雨", "#note", "\t", "007", "long " * 2_000],
]
NUMERIC_STRINGS = [
    "0",
    "5",
    "10",
    "10.0",
    "10.5",
    "-0",
    "-99",
    "12,5",
    "1e1",
    " 5",
    "5.",
    ".5",
    "٣",
    "5\n",
]
WORKER_IDS = [
    "W1",
    "W2",
    "W3",
    "W4",
    "W5",
    "W6",
    "w1",
    " W2 ",
    "W9",
    "wé",
    "WÉ",
    "",
    "(none)",
    None,
]
EXTIDS = [
    *(f"p{n}" for n in range(40)),
    "00000000-00",
    "00000000-00",
    " p1",
    "P1",
    "",
    None,
]
HOUSEHOLD_IDS = [*(f"h{n}" for n in range(25)), *["00000000"] * 5, "p1", "", None]
FORM_IDS = [
    "safety",
    "safety",
    "efficacy",
    "bednet-check",
    "v0demography",
    "Safety",
    "a b/ç",
]
VISITS = ["V1", "V2", "V3", "V4", "V5", "V6", "V7", "V8", "v1", "", None]
STATUSES = ["in", "in", "out", "refusal", "eos", " in", "", None]
STATE_MACHINES = ["FormBatch"] * 2 + [
    "Reporting",
    "Metadata",
    "Analysis",
    "FormBackup",
    "formbatch",
]
FAILURE_CAUSES = [
    '{"reason": "Out of memory", "container": {"exit_code": 137}, "trace": "a\\nb"}',
    '{"container": {"exit_code": -1}}',
    ' {"reason": "", "container": {"exit_code": null}} \n',
    '{"reason": 7, "container": {"exit_code": "7"}}',
    '{"reason": {"a": 1}, "container": {"exit_code": 1.0}}',
    '{"reason": "caf\\u00e9", "container": [1]}',
    '{"reason": null, "container": {"exit_code": true}}',
    '{"Reason": "case", "container": {"exit_code": 99999999999999999999}, "seal": [1]}',
    '{"reason": "big", "container": {"exit_code": 9007199254740993}}',
    *[
        "{}",
        '{"reason": "cut',
        '{"reason": "x"} more',
        '{"reason": "x"}]',
        "{},{}",
        "{}{}",
    ],
    *[
        "{'reason': 'x'}",
        '[{"reason": "x"}]',
        "null",
        "12",
        '"text"',
        "plain text",
        "",
        None,
    ],
]
EVENT_TYPES = [
    *[
        "ExecutionStarted",
        "TaskStateEntered",
        "TaskStarted",
        "TaskSucceeded",
        "TaskFailed",
    ]
    * 2,
    *["TaskTimedOut", "ExecutionSucceeded", "ExecutionSucceeded", "ExecutionFailed"],
    *["ExecutionAborted", "ExecutionTimedOut", "Task", "taskfailed", ""],
]


class _EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.runs = [
            f"arn:region:{self.pick(['s1', 's1', 's2', ''])}:execution:{self.pick(STATE_MACHINES)}:{n}"
            for n in range(110)
        ] + ["short", "Reporting:1", "execution:Reporting:2", ""]

    def sometimes(self, value, probability: float = 0.9):
        return value if self.random.random() < probability else None

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def day(self) -> date:
        if self.random.random() < 0.04:
            return self.pick([date(1970, 1, 1), date(2023, 8, 10), date(2024, 3, 1)])
        return date(2023, 9, 25) + timedelta(days=self.random.randrange(70))

    def day_text(self) -> str | None:
        return self.pick([str(self.day())] * 6 + [self.pick(BAD_DATES), None])

    def time(self, num_steps: int = 100, step_minutes: int = 720):
        jitter = timedelta(microseconds=self.pick([0, 0, 0, 0, 1, -1]))
        return (
            parse_timestamp("11-30 21:00")
            - timedelta(minutes=step_minutes * self.pick(range(-2, num_steps)))
            + jitter
        )

    def icf_hist(self) -> list[dict]:
        run_dates = [
            "10-17",
            "10-18",
            "10-30",
            "11-04",
            "11-05",
            "11-16",
            "11-20",
            "11-21",
            "11-30",
        ]
        icf_statuses = [None] * 5 + [
            "Verified",
            "Rectification",
            "Lost-Not Found",
            "rectification",
            "",
        ]
        rows = [
            {
                "run_date": f"2023-{self.pick(run_dates)}",
                "extid": self.pick(
                    [self.pick(EXTIDS), f"new{self.random.randrange(150)}"]
                ),
                "safety_icf_status": self.pick(icf_statuses),
                "efficacy_icf_status": self.pick(icf_statuses),
                "efficacy_status": self.pick(STATUSES),
                "safety_date": self.day_text(),
                "efficacy_date": self.day_text(),
                "safety_verification_date": self.day_text(),
                "efficacy_verification_date": self.day_text(),
                "most_recent_visit": self.pick(VISITS),
                "starting_safety_status": self.pick(STATUSES),
            }
            for _ in range(900)
        ]
        unchanged_rows = [
            {"run_date": f"2023-{run_date}", "extid": "steady"}
            for run_date in run_dates
        ]
        return self.with_copies([*rows, *unchanged_rows, {"run_date": "2023-11-10"}])

    def answers(self, **pools: list) -> list | None:
        edge_case_pools = {
            name: EDGE_CASE_STRINGS
            for name in ["notes", "Notes", "key", "extid", 'a.b, "c`"', " ", ""]
        }
        entries = [
            {"question": question, "answer": self.sometimes(self.pick(pool))}
            for question, pool in [
                *pools.items(),
                *self.random.choices([*pools.items()], k=1),
            ]
            if self.random.random() < 0.7
        ]
        if self.random.random() < 0.6:
            entries.append(
                {
                    "question": self.pick([*edge_case_pools, None]),
                    "answer": self.pick(EDGE_CASE_STRINGS),
                }
            )
        return self.pick([entries] * 8 + [[], None, [None, *entries]])

    def submissions(self) -> list[dict]:
        def make_individual() -> dict | None:
            answers = self.answers(
                age_years=NUMERIC_STRINGS,
                weight_kg=NUMERIC_STRINGS,
                safety_status=STATUSES,
            )
            return self.sometimes(
                {"extid": self.pick(EXTIDS), "answers": answers}, 0.97
            )

        def make_payload() -> dict:
            return {
                "form_id": self.pick(FORM_IDS),
                "todays_date": self.day_text(),
                "hhid": self.pick(HOUSEHOLD_IDS),
                "wid": self.pick(WORKER_IDS),
                "answers": self.answers(visit=VISITS, bednets=NUMERIC_STRINGS),
                "individuals": self.sometimes(
                    [make_individual() for _ in range(self.pick([0, 1, 3]))], 0.7
                ),
            }

        versions = {f"k{n}": [make_payload(), make_payload()] for n in range(80, 200)}
        versions["k80"] = [
            {**versions["k80"][0], "answers": empty} for empty in ([], None)
        ]
        rows = []
        for landing_id in self.random.sample(range(-(2**23), 2**25), 380):
            key = self.pick([self.pick(list(versions))] * 4 + ["k80"])
            rows.append(
                {
                    "landing_id": landing_id,
                    "instance_key": key,
                    "store_name": self.pick(["old", "old", "new", "new", "Old"]),
                    "landed_at": self.time(24),
                    "submitted_at": self.time(),
                    "updated_at": self.sometimes(self.time(1), 0.5),
                    **self.pick(versions[key]),
                }
            )
        return rows

    def csv_body(self) -> str:
        column_names = [
            "key",
            "hhid",
            "wid",
            "notes",
            "Notes",
            "n",
            'odd, "name"',
            "a.b",
            "body",
        ]
        header = self.random.sample(
            column_names, self.random.randrange(len(column_names))
        )
        header.append(self.pick(["todays_date"] * 9 + ["Todays_Date"]))
        self.random.shuffle(header)
        date_strings = [
            "2023-11-23",
            "2023-11-24",
            "2023-11-30",
            "2023-11-30 08:15:00",
            "2024-01-01",
        ]
        date_strings += ["", "NA", *self.pick([[]] * 4 + [BAD_DATES])]

        buffer = io.StringIO()
        line_terminator = self.pick(["\n", "\r\n"])
        quoting = self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
        buffer.write(
            self.pick(["", "", "\ufeff", line_terminator, "\ufeff" + line_terminator])
        )
        writer.writerow(header)
        for _ in range(self.pick([0, 1, 4, 12])):
            pools = [
                (
                    date_strings
                    if name == "todays_date"
                    else EDGE_CASE_STRINGS + NUMERIC_STRINGS
                )
                for name in header
            ]
            writer.writerow([self.pick(pool) for pool in pools])
            buffer.write(self.pick(["", "", "", line_terminator]))
        body = buffer.getvalue()
        return self.pick([body] * 10 + [body.rstrip("\r\n")] * 5 + ["", "\ufeff\r\n"])

    def form_files(self) -> list[dict]:
        paths = [
            *[
                f"clean-form/{form}/{form}.csv"
                for form in ("safety", "Safety", "bed-net", "_x y")
            ],
            *[
                "clean-form/safety/safety-repeat_individual.csv",
                "clean-form/safety/other.csv",
            ],
            *["clean-form/safety/safety.csv.bak", "clean-form/safety/SAFETY.CSV"],
            *[
                "clean-form-old/safety/safety.csv",
                "raw-form/safety/safety.csv",
                "clean-form.csv",
            ],
            *[
                "clean-form/a.csv/deep/er/part",
                "clean-form/x/.csv",
                "clean-form/x/[é]%20*:.csv",
            ],
        ]
        sites = ["s1", "s2", "s 3", "s4", "s-repeat"]
        keys = [f"{site}/{path}" for site in sites for path in paths]
        files = [
            {"object_key": key, "modified_at": self.time(3), "body": self.csv_body()}
            for key in [*keys, "top.csv"]
        ]
        non_csv_file = {
            "object_key": "s1/clean-form/x/a.txt",
            "modified_at": self.time(),
            "body": 'a"b',
        }
        return [*files, non_csv_file]

    def form_safety(self) -> list[dict]:
        return [
            {
                "instance_key": f"k{n}",
                "hhid": self.pick(HOUSEHOLD_IDS),
                "wid": self.pick([self.pick(WORKER_IDS), "W1"]),
                "todays_date": self.sometimes(self.day()),
                "visit": self.pick(VISITS),
                "start_time": self.sometimes(self.time(2), 0.7),
                "end_time": self.sometimes(self.time(2)),
                "num_members": self.pick([None, -1, 3, 2**31 - 1]),
            }
            for n in range(140)
        ]

    def safety_repeat_individual(self) -> list[dict]:
        extreme_values = [None, 0.0, -99.0, float("inf"), float("nan"), 1e-300, 1e300]
        rows = [
            {
                "parent_key": f"k{n}",
                "repeat_no": repeat_no,
                "extid": self.pick([self.pick(EXTIDS), *[f"only{n}"] * 3]),
                "safety_status": self.pick(STATUSES),
                "age_years": self.pick([None, -3, 0, 7, 30, 2**31 - 1]),
                "height_cm": self.pick([90.0, 160.0, 171.5, self.pick(extreme_values)]),
                "weight_kg": self.pick([12.0, 60.0, 600.0, self.pick(extreme_values)]),
            }
            for n in range(160)
            for repeat_no in self.random.sample(range(-1, 7), self.random.randrange(5))
        ]
        return self.with_copies(rows)

    def metadata_safety(self) -> list[dict]:
        rows = [
            {
                "extid": self.pick([self.pick(EXTIDS), *[f"r{n}"] * 4]),
                "starting_safety_status": self.pick(STATUSES),
                "hhid": self.pick(HOUSEHOLD_IDS),
                "full_name": self.sometimes(
                    "".join(
                        self.random.choices(
                            "aAbéÉ🌧 ", k=self.pick([0, 1, 3, 3, 4, 4, 4])
                        )
                    )
                ),
                "sex": self.pick(["female", "female", "male", "Male", None]),
                "dob": self.sometimes(date(self.pick([1990, 1990, 1991]), 1, 1)),
            }
            for n in range(260)
        ]
        return self.with_copies(rows)

    def anomaly_row(self) -> dict:
        form_ids = [
            *FORM_IDS,
            "v0demography-repeat_individual",
            "safety ",
            'x,"y"\nz',
            "NA",
            "",
            None,
        ]
        resolution_ids = [f"a{self.random.randrange(150)}"] * 8 + [
            "a0",
            "a0",
            "NA",
            " a1",
            "",
            None,
        ]
        return {
            "resolution_id": self.pick(resolution_ids),
            "form_id": self.pick(form_ids),
        }

    def anomalies_detection(self) -> list[dict]:
        rows = [
            {
                **self.anomaly_row(),
                "anomalies_id": self.pick([*"abcdefghijkl", "Z", "ｚ", "🌧", "", None]),
                "anomalies_reports_to_wid": self.pick(WORKER_IDS),
                "instance_key": self.sometimes(f"k{self.random.randrange(60, 200)}"),
                "detected_at": self.sometimes(self.time()),
            }
            for _ in range(500)
        ]
        return self.with_copies([*rows, {"form_id": "without_ids"}])

    def anomalies_resolution(self) -> list[dict]:
        rows = [
            {
                **self.anomaly_row(),
                "resolved_at": self.sometimes(self.time()),
                "remark": self.pick(EDGE_CASE_STRINGS),
            }
            for _ in range(260)
        ]
        return self.with_copies(
            [*rows, {"resolution_id": "z", "form_id": "only_resolved"}]
        )

    def execution_history(self) -> list[dict]:
        rows = [
            {
                "execution_arn": execution_arn,
                "seq": seq,
                "event_type": self.pick(EVENT_TYPES),
                "ts": self.time(16, 180),
                "state_entered": self.sometimes(
                    {"state_name": self.pick(["Pull", "Clean", 'a "b"\n%s', "", None])},
                    0.3,
                ),
                "error_name": self.pick(["Timeout", "Crash", None]),
                "cause": self.pick(FAILURE_CAUSES),
            }
            for execution_arn, num_events in zip(
                self.runs, [300, 301, 420] + [0, 1, 4, 6, 9, 12] * 20
            )
            for seq in self.random.sample(range(-20_000, 80_000), num_events)
        ]
        return self.with_copies(rows)

    def status_events(self) -> list[dict]:
        statuses = ["RUNNING", "SUCCEEDED", "FAILED"] * 3 + [
            "ABORTED",
            "TIMED_OUT",
            "failed",
            None,
        ]
        detail_type = "Step Functions Execution Status Change"
        rows = []
        for n in range(420):
            state_machine_arn = f"arn:{self.pick(['s1', 's1', 's2', ''])}:stateMachine:{self.pick(STATE_MACHINES)}"
            detail = {
                "status": self.pick(statuses),
                "state_machine_arn": self.pick(
                    [state_machine_arn] * 9 + ["Reporting", "x:Metadata", None]
                ),
                "execution_arn": self.pick(
                    [self.pick(self.runs)] * 8 + [f"lost:{n}", None]
                ),
            }
            rows.append(
                {
                    "event_id": f"e{n}",
                    "event_time": self.pick([self.time(), *[self.time(70, 30)] * 3]),
                    "event_source": self.pick(["aws.states"] * 15 + ["other"]),
                    "detail_type": self.pick([detail_type] * 15 + [""]),
                    "detail": self.sometimes(detail, 0.97),
                }
            )
        return self.with_copies(rows)

    def anomaly_rules(self) -> list[dict]:
        repeat_form_id = "safety-repeat_individual"
        rules = [
            ("safety", "visit", "required", {}),
            ("safety", "visit", "choice", {"allowed": ["V1", "V2", None]}),
            ("safety", "bednets", "range", {"low": 0.0, "high": 10.0}),
            ("safety", "bednets", "pattern", {}),
            ("efficacy", "bednets", "range", {}),
            ("efficacy", "visit", "choice", {}),
            ("bednet-check", "notes", "choice", {"allowed": []}),
            ("bednet-check", "", "Required", {}),
            (repeat_form_id, "age_years", "required", {}),
            (repeat_form_id, "weight_kg", "range", {"low": 5.0}),
            ("unused", "visit", "required", {}),
        ]
        return [
            dict(
                anomalies_id=f"rule{n}",
                form_id=form_id,
                question=question,
                rule_kind=kind,
                **params,
            )
            for n, (form_id, question, kind, params) in enumerate(rules)
        ]

    def ext_workers(self) -> list[dict]:
        chain_edges = [(f"C{n}", f"C{n + 1}") for n in range(9)]
        edges = [("W1", "w2 "), ("W2", "W3"), ("W3", "W1"), ("W4", "W1"), ("w4", "W5")]
        edges += [("W5", "W5"), ("W5", "C0")]
        edges += [("W6", "unlisted"), (None, "W1"), ("wé", None), ("", "W6")]
        rows = [
            {
                "wid": wid,
                "supervisor_wid": supervisor_wid,
                "team": self.pick(["North", "east", "", None]),
            }
            for wid, supervisor_wid in edges + chain_edges
        ]
        return self.with_copies(rows)

    def anomalies_correction(self) -> list[dict]:
        suffixes = [
            "",
            "",
            "",
            " ",
            *(f"/individual[{n}]" for n in (0, 1, 1, 2, 9, 10**12)),
        ]
        questions = [
            "visit",
            "bednets",
            "age_years",
            "todays_date",
            "hhid",
            "wid",
            "extid",
            "key",
        ]
        return [
            {
                "correction_id": correction_id,
                "entered_at": self.time(24),
                "record_key": self.sometimes(
                    f"k{self.pick(range(75, 130))}{self.pick(suffixes)}"
                ),
                "question": self.pick([*questions, "Visit", None]),
                "new_answer": self.pick(
                    [*NUMERIC_STRINGS, "NA", "", " v1", "W1", "2023-09-01", None]
                ),
            }
            for correction_id in range(300)
        ]

    def submission_participants(self) -> list[dict]:
        rows = [
            {
                "instance_key": f"k{self.pick(range(70, 200))}",
                "extid": self.pick(EXTIDS),
                "icf_kind": self.pick(
                    ["safety", "efficacy", "Safety", "other", "", None]
                ),
            }
            for _ in range(100)
        ]
        return self.with_copies(rows)

    def household_arms(self) -> list[dict]:
        rows = [
            {
                "hhid": self.pick(HOUSEHOLD_IDS),
                "cluster_id": self.sometimes(self.pick(EDGE_CASE_STRINGS)),
                "arm": self.pick(
                    ["control", "control", "treatment", "treatment", "", None]
                ),
            }
            for _ in range(40)
        ]
        return self.with_copies([*rows, {}])


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseDataGenerator(seed)
    return write_tables(
        output_dir, **{name: getattr(generator, name)() for name in SCHEMAS}
    )
