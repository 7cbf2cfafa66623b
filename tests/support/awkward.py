"""Small random tables with mostly edge-case values and frequent key collisions.

Only the invariants the jobs may rely on hold: key columns are non-null, and rows sharing a key are exact
duplicates. All data is synthetic, including the corrupt workbooks and malformed payloads.
"""

from __future__ import annotations

import itertools
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import workbook_files as xlsx

MEMBER_IDS = [
    "1",
    "1 ",
    "10",
    "100",
    "99",
    "",
    "a",
    "A",
    "é",
    "～",
    "😀",
    "22218",
    *map(str, range(200, 290)),
]
# The first two do not exist in New York because they fall in the daylight saving time gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 999_999),
    datetime(2024, 3, 10, 2, 59, 59),
    datetime(2024, 3, 10, 3, 0, 0, 1),
    datetime(2024, 3, 10, 1, 59, 59, 500),
    datetime(2024, 3, 11),
    datetime(2024, 2, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 15),
    datetime(2024, 1, 14, 23, 59, 59, 999_999),
    datetime(2023, 11, 5, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 250_000),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    member_tables = _make_member_tables(rng)
    order_tables = _make_order_tables(rng, member_tables["member_addresses"])
    return (
        member_tables
        | order_tables
        | _make_workbook_tables(rng)
        | _make_file_tables(rng)
        | _make_quote_tables(rng)
    )


def _sample_row(rng: Random, **choices: list) -> dict:
    return {column: rng.choice(values) for column, values in choices.items()}


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _make_member_tables(rng: Random) -> dict[str, list[dict]]:
    blanks = [None, "", "  "]
    shared_choices = {
        "full_address": [None, "", "1 Elm\rAyr", "1 Elm\rAyr "],
        "city": ["Ayr", "Ayr ", "ayr", None],
        "state_province": ["VA", "VA", " VA"],
        "zip": ["01234", "01234 ", "01234-0042", "     7", None],
    }
    titles = ["Dr"] * 16 + [
        None,
        "",
        "swets ",
        " SWETS",
        "SWETS\t",
        "SWETS2",
        "Exhibit only",
        "DISTRIBUTOR",
    ]
    member_choices = {
        "title": titles,
        "company": ["Acme", "Acme", "\t", *blanks],
        "company_sort": ["ACME", None],
        "company_record": [0, 0, 0, 1, None],
        "chapter": ["va ", "VA", "", None],
        "last_updated": [None, *EDGE_CASE_TIMESTAMPS],
    }
    address_choices = {
        "purpose": ["MAIN"] * 5 + ["main ", " MAIN", "HOME", "Office ", None],
        "address_1": [
            "1 Elm",
            "1 ELM ",
            "1 Élm",
            *blanks,
            *(f"{number} Oak" for number in range(6)),
        ],
        "address_2": [None, " ", "apt 2", "APT 2"],
        "country": ["US", None],
        "mail_code": ["C1", None],
        "last_updated": [None] * 8 + EDGE_CASE_TIMESTAMPS[5:],
    }
    move_choices = {
        "ncoa_mtype": ["I", "i ", "F", None],
        "new_add1": ["2 Fir ", "\t", "2 Fir", "3 Fir"] * 5 + blanks,
        "new_add2": ["Apt 2 ", *blanks],
        "new_city": ["Bath ", " Bath", "Bath\n"] * 6 + blanks,
        "new_state": ["VA", "va ", "MD", "NY"] * 5 + blanks,
        "new_zip": ["02139", "02139 "] * 9 + blanks,
        "new_zip4": ["0042 ", *blanks],
    }
    delivery_choices = {
        "status": [0] * 8 + [1, 2, None],
        "received_at": EDGE_CASE_TIMESTAMPS,
    }
    keys = rng.sample(list(itertools.product(MEMBER_IDS, [-1, 2, 10, 2**40])), 280)
    moves = [
        {"clientid": member_id, "addressid": number}
        | _sample_row(rng, **move_choices, **delivery_choices)
        for member_id, number in rng.choices(
            [*keys, (None, 2), ("1", None), ("?", 2), ("1", 3)], k=420
        )
    ]
    redelivered_moves = [
        row | _sample_row(rng, **delivery_choices) for row in rng.sample(moves, 40)
    ]
    return {
        "members": [
            {"id": key} | _sample_row(rng, **member_choices, **shared_choices)
            for key in MEMBER_IDS[:-2]
        ],
        "member_attrs": [
            {"id": key} | _sample_row(rng, bookstore=[0] * 12 + [1, None])
            for key in MEMBER_IDS[1:]
        ],
        "member_addresses": [
            {"id": key, "address_num": num}
            | _sample_row(rng, **address_choices, **shared_choices)
            for key, num in keys
        ],
        "address_moves": _with_duplicates(rng, moves + redelivered_moves),
        "products": [
            {"product_major": major, "product_minor": minor}
            for major, minor in [
                ("CHAPT", "VA"),
                ("chapt ", "Va "),
                ("CHAPT", None),
                ("BOOK", "MD"),
                (None, "NY"),
            ]
        ],
    }


def _make_order_tables(rng: Random, addresses: list[dict]) -> dict[str, list[dict]]:
    order_numbers = [
        1.0,
        7.125,
        1.005,
        0.00999,
        -0.001,
        -2.675,
        1e15,
        math.inf,
        math.nan,
    ]
    totals = [
        "0",
        "1.0",
        "1.1",
        "1.1001",
        "-5",
        "999999999999999.9999",
        "-999999999999999.9998",
    ]
    order_choices = {
        "stage": [
            "completed",
            "INVOICE ",
            "invoice",
            "shippaper",
            "ShipPaper ",
            " invoice",
            "quote",
            "",
            None,
        ],
        "order_type_code": ["reg", "reg", "Credit ", "return", "gift", None],
        "total_charges": [*map(Decimal, totals), None],
        "bt_id": [*MEMBER_IDS, None],
        "source_system": ["WEB", "web", "", None],
        "updated_by": ["ann", "bo", None],
        "hold_comment": [None, None, "", "two\nlines"],
        "hold_flag": [None, 0, 0],
    }
    updates = [
        *itertools.product(range(-2, 25), order_numbers),
        *itertools.product([98, 99], range(100, 300)),
    ]
    images = []
    for statement_id, order_number in updates:
        changed_at = rng.choice(EDGE_CASE_TIMESTAMPS)
        address = rng.choice(addresses)
        street = address["address_1"]
        ship_to = {
            "st_id": address["id"],
            "address_1": street and street.swapcase(),
            "zip": address["zip"],
        }
        for image in rng.choice(
            [("deleted", "inserted")] * 7
            + [("deleted",), ("inserted",), ("Inserted", "")]
        ):
            key = {
                "statement_id": statement_id,
                "order_number": float(order_number),
                "image": image,
            }
            images.append(
                key
                | ship_to
                | _sample_row(
                    rng,
                    changed_at=[changed_at] * 30 + EDGE_CASE_TIMESTAMPS,
                    **order_choices,
                )
            )
    year_boundary_timestamps = [
        datetime(2023, 12, 25, 23, 59) + timedelta(days=days) for days in range(14)
    ]
    events = [
        _sample_row(
            rng,
            event_id=[1, 2],
            ts=[None, *EDGE_CASE_TIMESTAMPS, *year_boundary_timestamps],
            user_id=[None, 0, 1],
        )
        for _ in range(70)
    ]
    return {"order_images": _with_duplicates(rng, images), "events": events}


def _make_sheet_rows(rng: Random) -> list[list]:
    edge_values = [
        None,
        "",
        " ",
        "N/A",
        "NA ",
        "null",
        "1,204",
        "7\n",
        "-1",
        "٣",
        "1e5",
        1.5,
        10**9,
        10**19,
        True,
    ]
    edge_values += [
        'say "hi"',
        "a\rb\r\nc",
        "\\",
        "😀",
        xlsx.ERROR_CELL,
        xlsx.FORMULA_CELL,
        xlsx.RICH_CELL,
    ]
    edge_values += [xlsx.make_styled_cell(45000, 1)]
    typical_values = {
        "ID": [7, "07", "x "],
        "Calendar Month": [1, "02", 5, 12, 13, "00"],
        "Calendar Year": [2023, 2024, "0000"],
    }
    extra_headers = [
        "ID",
        "Name",
        "Year",
        "id",
        "row_number",
        "NA",
        " ",
        None,
        5,
        "a,b",
        "x|y",
        "x|y",
        " Org Name\n",
    ]
    headers = [header for header in xlsx.HEADERS if rng.random() < 0.93] + rng.sample(
        extra_headers, rng.randrange(4)
    )
    rng.shuffle(headers)
    rows = [
        [
            rng.choice(
                edge_values
                if rng.random() < 0.12
                else typical_values.get(header, [0, 12])
            )
            for header in [*headers, None]
        ]
        for _ in range(rng.randrange(12))
    ]
    padded_headers = [
        f" {header}\t" if header == "ID" and rng.random() < 0.3 else header
        for header in headers
    ]
    return [
        padded_headers,
        *(row[: rng.choice([0, 3, -1, -1, -1, -1, -1, 99])] for row in rows),
    ]


def _make_workbook_tables(rng: Random) -> dict[str, list[dict]]:
    names = [
        "r.xlsx",
        "r.XLSX",
        "r.xlsx.xlsx",
        "r.csv",
        "_r.xlsx",
        ".xlsx",
        "A+B 100%.xlsx",
        "é:*?[1]{2}#.xlsx",
    ]
    names += [
        "",
        "..",
        "r.xlsx.gz",
        "line\nbreak.xlsx",
        "r.xlsx\n",
        "n" * 300 + ".xlsx",
    ]
    keys = list(
        itertools.product(
            ["in", "../up"],
            [prefix + name for prefix in ("", "a/", "/b//") for name in names],
        )
    )
    valid_workbook = xlsx.workbook(AutoPopulate=[xlsx.HEADERS, [1]])
    invalid_workbooks = [
        None,
        b"",
        b"ID,Name",
        valid_workbook[:-30],
        xlsx.workbook(AutoPopulate='<row r="1"><c>'),
    ]
    invalid_workbooks += [
        xlsx.workbook(autopopulate=[["ID"]]),
        xlsx.workbook(AutoPopulate=[]),
    ]
    invalid_workbooks += [xlsx.workbook(AutoPopulate=[[], ["ID"], [1]])]
    contents = invalid_workbooks * 2 + [
        xlsx.workbook(Notes=[["ID"], [9]], AutoPopulate=_make_sheet_rows(rng))
        for _ in range(54)
    ]
    objects = [
        {
            "bucket": bucket,
            "object_key": key,
            "stored_at": rng.choice(EDGE_CASE_TIMESTAMPS[:3]),
            "content": content,
        }
        for (bucket, key), content in zip(rng.sample(keys, len(contents)), contents)
    ]

    records = [xlsx.make_s3_event_record(*key) for key in keys]
    malformed_records = [
        None,
        5,
        "text",
        [],
        {"s3": 7},
        {"s3": {"bucket": {"name": "in"}, "object": {"key": None}}},
    ]
    malformed_records += [
        {
            "s3": {
                "bucket": {"name": "in"},
                "object": {"key": "100%+%zz%C3%2B%ED%A0%80%252B%"},
            }
        }
    ]
    payloads = [
        xlsx.make_s3_event_payload(
            *rng.sample(records + malformed_records * 3, rng.randrange(4))
        )
        for _ in range(90)
    ]
    valid_payload = xlsx.make_s3_event_payload(records[0])
    payloads += [
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        '{"Records": {}}',
        valid_payload[:-1],
        f"{valid_payload} junk",
        f"[{valid_payload}]",
    ]
    payloads += [
        f"{valid_payload},{valid_payload}",
        valid_payload.replace('"', "'"),
        valid_payload.lower(),
        f"\n{valid_payload}\n",
    ]
    events = [
        {
            "event_id": event_id,
            "received_at": EDGE_CASE_TIMESTAMPS[0],
            "payload": payload,
        }
        for event_id, payload in enumerate(payloads)
    ]
    return {"stored_objects": objects, "arrival_events": _with_duplicates(rng, events)}


def _make_file_tables(rng: Random) -> dict[str, list[dict]]:
    prefixes = [
        "a_b_c_",
        "a_b_c_",
        "a_b_d_",
        "A_b_c_",
        "_",
        ".",
        "x.",
        "up/",
        "é %20*[#?: ",
        "a_b_c_d_",
        "",
    ]
    date_strings = [
        "20240114",
        "20240115",
        "20240229",
        "20240110",
        "20230229",
        "20991231",
        "00000101",
        "15000101",
        "2024011",
    ]
    date_strings += ["2024030112", "99999999_20240301", "٢٠٢٤٠٣٠١"]
    names = sorted(
        {
            "".join(parts)
            for parts in itertools.product(
                prefixes, date_strings, [".txt", ".TXT", ".v2.gz", ".", ""]
            )
        }
    )
    source_names = rng.sample(names, 320)
    file_choices = {
        "source_year": [2024] * 12 + [2023, 2025, -1, None],
        "source_month": [1, 2, 3] * 5 + [0, 4, 13, None],
        "published_at": EDGE_CASE_TIMESTAMPS,
        "content": [b"", b"\x00\xff", b"data", None],
    }
    file_dates = [date(2023, 12, 27) + timedelta(days=days) for days in range(24)]
    file_dates += [None, date(2024, 3, 13), date(2024, 3, 14), date(2024, 3, 15)]
    job_choices = {
        "run_id": [1, 2, 3],
        "process": ["file_pull"] * 5 + ["table_load", "FILE_PULL"],
        "file_name": [None] * 8 + rng.sample(source_names, 70),
        "file_date": file_dates,
        "dataset_id": [1, 1, 2, -3, None],
    }
    event_choices = {
        "entity": ["job", "job", "job", "phase", "file", "Job"],
        "event": ["opened", "completed", "completed", "error", "ERROR"],
        "event_ts": EDGE_CASE_TIMESTAMPS,
    }
    ledger = []
    for job_id in range(-5, 200):
        job_defaults = _sample_row(rng, **job_choices)
        for seq in rng.sample(range(1, 9), rng.randint(1, 4)):
            fields = (
                job_defaults if rng.random() < 0.85 else _sample_row(rng, **job_choices)
            )
            ledger.append(
                {"job_id": job_id, "seq": seq}
                | fields
                | _sample_row(rng, **event_choices)
            )
    return {
        "source_files": _with_duplicates(
            rng,
            [
                {"file_name": name} | _sample_row(rng, **file_choices)
                for name in source_names
            ],
        ),
        "ingest_ledger": _with_duplicates(rng, ledger),
    }


def _make_quote_tables(rng: Random) -> dict[str, list[dict]]:
    symbols = ["AB", "ab", "AB ", "", *(f"S{number}" for number in range(26))]
    trade_dates = [
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 12, 30),
        date(2023, 12, 31),
        date(2024, 1, 2),
    ]
    trade_dates += [
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 3, 8),
    ]
    trade_dates += [date(2024, 3, 11)]
    quote_choices = {
        "close_price": [1.0, 2.5, 3.25, 10.0, 0.0, -1.0, None, math.inf, math.nan],
        "open_price": [1.0, None],
        "volume": [0, 2**40, None],
        "provider_error": [None] * 10 + ["", "timeout"],
    }
    keys = rng.sample(
        list(
            itertools.product(
                symbols,
                trade_dates,
                [*EDGE_CASE_TIMESTAMPS[:3], EDGE_CASE_TIMESTAMPS[5]],
            )
        ),
        420,
    )
    quotes = [
        {"symbol": symbol, "trade_date": day, "quoted_at": ts}
        | _sample_row(rng, **quote_choices)
        for symbol, day, ts in keys
    ]
    portfolio_symbols = [
        {"portfolio_id": portfolio_id, "list_index": index}
        | _sample_row(rng, symbol=[*symbols, None, "?"])
        for portfolio_id in range(6)
        for index in range(portfolio_id * 5)
    ]
    return {
        "symbol_quotes": _with_duplicates(rng, quotes),
        "portfolio_symbols": portfolio_symbols,
    }
