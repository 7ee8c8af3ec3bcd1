"""Small synthetic input tables that cover the edge cases the schemas allow.

Names are empty, differ only in case or contain quotes, slashes and line breaks. Amounts are null,
negative, on a rounding tie or near the limit of their type. The data is skewed: one database, one
warehouse and one table each account for about a third of their input's rows. The malformed lines
and files are also synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.tables import GIB

DATABASE_NAMES = [
    "APP_PROD_ACME",
    "app_prod_acme",
    " APP_PROD_ACME ",
    "APP_INT_ACME",
    "APP_SPM_ACME",
    "APP_ACME",
    "SOLO",
    "SPM_SOLO",
    "A_",
    "_A",
    "__",
    "",
    "A__B",
    'OLD "x", y_UAT_Zoë',
    "APP_DEV_雲🧊",
    "APP_DEV_￮",
    "LINE\nBREAK_DEV_X",
    "CARRIAGE\r\nRETURN_DEV_X\r",
    "BACK\\SLASH_DEV_X\\",
    '""',
    "null",
    "SYSTEM_SHARE",
]

ACCOUNT_CONFIG_ROWS = [
    ("ACC102", "Stage-Kel", ["SOLO", "SOLO", None, "SYSTEM_SHARE", "UNKNOWN", "A_"]),
    ("acc102", "STAGE-kel", []),
    ("a b/é=%41", "lab-érin Zun-3", [None]),
    ("007", "solo", None),
    ("", "-", ["", "APP_PROD_ACME"]),
    ("REFUSED", "Ops-Vor", ["SOLO"]),
    ("NO_SNAPSHOT", "Ops-Tam", ["SOLO"]),
    ("SILENT", "Ops-Tam", None),
]
ACCOUNTS = [row[0] for row in ACCOUNT_CONFIG_ROWS if row[0] != "SILENT"] + [
    "UNCONFIGURED"
]

FIRST_DAY = date(2023, 11, 25)
RUN_DATE = date(2024, 2, 1)

TEXT_VALUES = [
    None,
    "",
    "plain",
    'q"uote\\ /',
    "\b\t\n\f\r\x00\x1f\x7f\x85 ",
    "é 雲 🧊",
    "undefined",
    "undeundefinedfined Undefined",
    "u\ndefined",
]

STORAGE_LINES = [
    None,
    "",
    " ",
    "USAGE_DATE,DATABASE_NAME,BYTES,FAILSAFE",
    "2024-02-06,SOLO,1,2",
    "2024-02-06,SOLO,3,",
    '"2024-02-06","SOLO","","007"',
    '2024-02-07,"OLD ""x"", y_UAT_Zoë",1,2',
    '2024-02-07,"LINE\nBREAK_DEV_X",1,2',
    '2024-02-07,"""""",1,2',
    "2024-02-14, APP_PROD_ACME ,999999999999999999,0",
    "0001-01-01,SOLO,1,2",
    "1582-10-10,SOLO,1,2",
    "0000-01-01,SOLO,1,2",
    "2024-02-30,SOLO,1,2",
    "2024-2-6,SOLO,1,2",
    "2024-02-06 ,SOLO,1,2",
    "2024-02-06,,1,2",
    '2024-02-06,"",1,2',
    '2024-02-06,SO"LO,1,2',
    '2024-02-06,"SOLO"x,1,2',
    '2024-02-06,"SOLO,1,2',
    '2024-02-06,SOLO,1,2,"',
    "2024-02-06,SOLO,1",
    "2024-02-06,SOLO,1,2,",
    "2024-02-06,SOLO,1,2\n",
    "2024-02-06,SOLO,-1,2",
    "2024-02-06,SOLO,١,2",
    "2024-02-06,SOLO,1000000000000000000,2",
    '2024-02-06,"' + 'long ""name"", ' * 4000 + '",1,2',
]

_METERING_JSON_PREFIX = '{"start_time":"2024-02-11 10:00:00","warehouse_name":"W"'
METERING_LINES = [
    None,
    "",
    "null",
    "5",
    "{}",
    _METERING_JSON_PREFIX,
    _METERING_JSON_PREFIX + "}",
    f" {_METERING_JSON_PREFIX}}}\n",
    f"[{_METERING_JSON_PREFIX}}}]",
    _METERING_JSON_PREFIX + "} trailing",
    f"{_METERING_JSON_PREFIX}}}{_METERING_JSON_PREFIX}}}",
    _METERING_JSON_PREFIX.replace('"', "'") + "}",
    _METERING_JSON_PREFIX + ',"credits_used":null,"other":{"a":1,"a":[2]},"seal":1}',
    _METERING_JSON_PREFIX + ',"credits_used":"0.000000001"}',
    _METERING_JSON_PREFIX + ',"credits_used":"' + "9" * 29 + '.999999999"}',
    _METERING_JSON_PREFIX + ',"credits_used":"' + "9" * 30 + '"}',
    _METERING_JSON_PREFIX + ',"credits_used":"0.0000000001"}',
    _METERING_JSON_PREFIX + ',"credits_used":"1."}',
    _METERING_JSON_PREFIX + ',"credits_used":"1\\n"}',
    _METERING_JSON_PREFIX + ',"credits_used":""}',
    _METERING_JSON_PREFIX + ',"credits_used":1.5}',
    _METERING_JSON_PREFIX + ',"CREDITS_USED":"1.5"}',
    '{"start_time":"2024-03-10 02:30:00","warehouse_name":" \\u00d6\\ud83e\\uddca\\"\\/ "}',
    '{"start\\u005ftime":"2024-02-11 10:00:00","warehouse_name":"W"}',
    '{"start_time":"2024-02-11 24:00:00","warehouse_name":"W"}',
    '{"start_time":"2024-02-11 10:00:60","warehouse_name":"W"}',
    '{"start_time":"2024-02-11T10:00:00","warehouse_name":"W"}',
    '{"start_time":"2024-02-11 10:00:00","warehouse_name":7}',
    '{"start_time":"2024-02-11 10:00:00","warehouse_name":""}',
]

RATIO_FILE_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"E_R_SOLO": 2',
    '{"E_R_SOLO": 2} {}',
    '{"E_R_SOLO": "2"}',
    '{"E_R_SOLO": 2, "E_R_A_": null}',
    '{"E_R_SOLO": 2, "E_R_A_": true}',
    '{"E_R_SOLO": 2, "E_R_A_": [1]}',
    '{"E_R_SOLO": 1.5, "x": 0, "E_R_SOLO": 2.5e-1, "E_R_\\u0053OLO": 3}',
    '{"": 1, "_": 2, "__": 3, "___": 4, "E_R": 5, "e_r_NEW": 6, "E_R_NEW": -7.25}',
    '{"E_R_APP_DEV_\\u96f2\\ud83e\\uddca": 0.1234567890123456789, "E_R_BIG": 1e22}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    databases = [
        (account, name)
        for account in ACCOUNTS
        for name in DATABASE_NAMES
        if rng.random() < 0.8
    ]
    tables = _generate_table_inventory(rng, databases)
    return {
        "account_config": ACCOUNT_CONFIG_ROWS,
        "report_requests": _generate_report_requests(),
        "database_inventory": _generate_database_inventory(rng, databases),
        "table_inventory": tables,
        "access_errors": _generate_access_errors(rng, databases, tables),
        "storage_usage": _add_redelivered_rows(
            rng, _generate_storage_usage(rng, databases)
        ),
        "warehouse_metering": _add_redelivered_rows(
            rng, _generate_metering(rng, databases)
        ),
        "ratio_cache": [
            (*key, rng.choice([0.0, 0.5, 2.675, 3.14, 1e9]))
            for key in rng.sample(databases, len(databases) // 2)
        ],
        "ratio_files": _generate_ratio_files(rng),
        "export_lines": _generate_export_lines(rng),
        **_generate_content_tables(rng, len(tables)),
    }


def _generate_report_requests() -> list[tuple]:
    periods = [
        ("M", None, None),
        ("M", "junk", ""),
        ("W", None, None),
        ("w", None, None),
        (None, "2023-12-30", "2024-1-2"),
        ("", "0001-1-1", "9999-12-31"),
        ("N", "2024-01-09", "2024-01-09"),
        ("N", "2024-01-10", "2024-01-09"),
        ("N", "2023-02-29", "2024-01-09"),
        ("N", "0000-01-01", "2024-01-09"),
        ("N", "2024-01-01 ", "2024-01-09"),
        ("N", "2024-01-01", "2024-01-09\n"),
        ("N", "2024-01", "2024-01-09T"),
        ("N", "2024-01-01", None),
    ]
    runs = [
        (RUN_DATE, True),
        (RUN_DATE, False),
        (date(2024, 1, 1), True),
        (date(2024, 2, 4), True),
    ]
    requests = [
        (run_date, *period, all_databases)
        for period in periods
        for run_date, all_databases in runs
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _generate_database_inventory(rng: Random, databases: list[tuple]) -> list[tuple]:
    rows = []
    for key in databases:
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            created_on = FIRST_DAY + timedelta(rng.randrange(-60, 60))
            dropped_on = rng.choice(
                [None, None, created_on + timedelta(rng.randrange(-3, 50))]
            )
            rows += [(*key, created_on, dropped_on)] * rng.choice([1, 1, 2])
    return rows


def _generate_table_inventory(rng: Random, databases: list[tuple]) -> list[tuple]:
    schemas = ["PUBLIC"] * 6 + ["INFORMATION_SCHEMA", "information_schema"]
    row_counts = [None, None, 0, 7, 10**9, 5 * 10**12]
    database_keys = [key for key in databases for _ in range(rng.randrange(4))]
    tables = [
        (table_id, *key, rng.choice(schemas), "T", "VIEW", rng.choice(row_counts))
        for table_id, key in enumerate(database_keys, start=3)
    ]
    large_tables = [(0, 10**8), (1, None), (2, 2**63 - 1)]
    return tables + [
        (table_id, "ACC102", f"BIG_{table_id}", "PUBLIC", "T", "BASE TABLE", row_count)
        for table_id, row_count in large_tables
    ]


def _generate_access_errors(
    rng: Random, databases: list[tuple], tables: list[tuple]
) -> list[tuple]:
    return [
        ("REFUSED", None, None, None),
        ("REFUSED", None, None, "again"),
        ("NOWHERE", None, None, "an account that nothing else knows"),
        (
            "ACC102",
            "NOT_INVENTORIED",
            tables[5][0],
            "a table under another database's name",
        ),
        *((*key, None, "listing\nfailed") for key in rng.sample(databases, 6)),
        *(
            (table[1], table[2], table[0], None)
            for table in rng.sample(tables[:-3], 8) * 2
        ),
    ]


def _generate_storage_usage(rng: Random, databases: list[tuple]) -> list[tuple]:
    def random_size() -> int | None:
        return rng.choice(
            [None, 0, 1, GIB // 8, -GIB // 8] + [rng.randrange(900 * GIB)] * 9
        )

    rows = []
    for account, name in databases:
        start_offset = rng.choice([0, 0, 0, 40, 68])
        density = rng.choice([0.03, 0.6, 0.95, 0.95])
        never_measured = rng.random() < 0.05
        for offset in range(start_offset, rng.choice([30, 60, 78, 78, 78, 78])):
            day = FIRST_DAY + timedelta(offset)
            if rng.random() < density and (account, day) != ("NO_SNAPSHOT", RUN_DATE):
                rows.append(
                    (
                        account,
                        day,
                        name,
                        None if never_measured else random_size(),
                        random_size(),
                    )
                )
    hot_key_days = (
        FIRST_DAY + timedelta(rng.randrange(78)) for _ in range(len(rows) // 2)
    )
    rows += [
        ("ACC102", day, "APP_PROD_ACME", random_size(), random_size())
        for day in hot_key_days
    ]
    rows += [
        ("007", day, "HUGE_X", 2**63 - 1, 2**63 - 1)
        for day in [date(2024, 1, 9), RUN_DATE] * 2
    ]
    return [
        (*row, _random_arrival_time(rng, datetime.fromisoformat(str(row[1]))))
        for row in rows
    ]


def _generate_metering(rng: Random, databases: list[tuple]) -> list[tuple]:
    def generate_row(account: str, name: str, num_days: int) -> tuple:
        start_time = datetime(2023, 11, 25) + timedelta(
            hours=rng.randrange(24 * num_days)
        )
        start_time += rng.choice(
            [timedelta(0)] * 3 + [timedelta(minutes=30), -timedelta.resolution]
        )
        typical_credits = Decimal(rng.randrange(10**9)).scaleb(-9)
        edge_cases = [
            None,
            Decimal(0),
            Decimal("-0.125"),
            Decimal("0.005"),
            300 * typical_credits**4,
        ]
        credits = rng.choice(edge_cases + [typical_credits] * 20)
        return (
            account,
            start_time,
            name,
            credits and round(credits, 9),
            _random_arrival_time(rng, start_time),
        )

    warehouses = [(account, "ADHOC") for account in ACCOUNTS]
    for account, name in databases:
        *leading_tokens, last_token = name.split("_")
        for workload in rng.sample(["SPM", "INT", "SPM", "INT", "spm", "ADHOC"], 2):
            suffix = rng.choice([""] * 9 + [" "])
            warehouses.append(
                (account, "_".join([*leading_tokens, workload, last_token]) + suffix)
            )
        warehouses += [(account, name)] * (rng.random() < 0.1)
    rows = []
    for warehouse in warehouses:
        num_days = rng.choice([10, 38, 78, 78])
        rows += [
            generate_row(*warehouse, num_days) for _ in range(rng.choice([1, 5, 60]))
        ]
    return rows + [
        generate_row("ACC102", "APP_PROD_SPM_ACME", 78) for _ in range(len(rows) // 2)
    ]


def _random_arrival_time(rng: Random, event_time: datetime) -> datetime:
    return event_time + timedelta(
        hours=rng.choice([1, 1, 1, 1, 6, 30, 48, 72, 73, 400])
    )


def _add_redelivered_rows(rng: Random, rows: list[tuple]) -> list[tuple]:
    duplicates = rng.choices(rows, k=len(rows) // 15)
    rows = rows + [
        (*row[:-1], row[-1] + timedelta(rng.choice([0, 45]))) for row in duplicates
    ]
    rng.shuffle(rows)
    return rows


def _generate_ratio_files(rng: Random) -> list[tuple]:
    bodies = RATIO_FILE_BODIES * 2 + [
        json.dumps(
            {f"E_R_{name}": rng.random() for name in rng.sample(DATABASE_NAMES, 8)}
        )
        for _ in range(12)
    ]
    return [
        (file_id, rng.choice(ACCOUNTS[:3]), datetime(2024, 1, rng.choice([1, 2])), body)
        for file_id, body in enumerate(bodies)
    ]


def _generate_export_lines(rng: Random) -> list[tuple]:
    lines = [("storage", line) for line in STORAGE_LINES] + [
        ("Storage", STORAGE_LINES[4])
    ]
    lines += [("metering", line) for line in METERING_LINES]
    return [
        (
            line_id,
            rng.choice(ACCOUNTS[:2]),
            feed,
            datetime(2024, 2, rng.choice([13, 14])),
            line,
        )
        for line_id, (feed, line) in enumerate(lines * 3)
    ]


def _generate_content_tables(rng: Random, table_count: int) -> dict[str, list[tuple]]:
    """Generate content rows. Tables 0 and 1 are large and share row IDs across both layouts."""
    choice = rng.choice
    table_ids = [
        choice([0, 0, 1, 2] + [rng.randrange(table_count + 9)] * 2) for _ in range(7500)
    ]
    dates = [None, date(2024, 1, 2), date(1, 1, 1)]
    tickets, devices = [], []
    for row_id, table_id in enumerate(table_ids, start=-100):
        body = "word " * (row_id // 40) if table_id == 0 else choice(TEXT_VALUES)
        tags = choice([None, [], [None], [choice(TEXT_VALUES), choice(TEXT_VALUES)]])
        flag = choice([None, True, False])
        number = choice([None, 0, -(2**31)])
        tickets.append(
            (
                row_id,
                table_id,
                choice(dates),
                choice(TEXT_VALUES),
                body,
                number,
                flag,
                tags,
            )
        )
        if row_id != -100 + table_ids.index(0):
            site = choice([None, {"place": choice(TEXT_VALUES), "storey": number}])
            levels = choice([None, [], [None, -1, 20]])
            devices.append(
                (
                    row_id,
                    table_id,
                    choice(TEXT_VALUES),
                    choice(dates),
                    number,
                    flag,
                    levels,
                    site,
                )
            )
    rng.shuffle(tickets)
    return {"ticket_rows": tickets, "device_rows": devices}
