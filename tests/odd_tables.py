"""Small input tables covering many edge cases. All values are synthetic, and the CSV text is
intentionally malformed.
"""

import random
from datetime import datetime, timedelta

from tests.helpers import line

NAN = float("nan")

CODES = [
    *(f"2000{digit}" for digit in range(6)),
    *(
        "20001 ",
        "2000a",
        "2000A",
        "\N{WRAPPED PRESENT}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
        "",
        "9" * 21,
        None,
    ),
    *("POST", "post", "DOT", "C2", "B", "bank charges", "AMAZONFEE", "M", "gift"),
]
DESCRIPTIONS = [
    *(
        "RED MUG",
        "red mug",
        "\tRED MUG\N{NO-BREAK SPACE}",
        "BLUE RUG",
        "CRÈME JUG",
        'TIN, 9"',
        "A\nB",
    ),
    *(
        "",
        " ",
        "nan",
        "None",
        " None\N{IDEOGRAPHIC SPACE}",
        None,
        None,
        "X" * 256,
        "\N{WRAPPED PRESENT}" * 255,
    ),
]
QUANTITIES = [
    1,
    1,
    1,
    2,
    2,
    3,
    5,
    12,
    0,
    -1,
    -3,
    None,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**33),
]
PRICES = [
    1.0,
    1.0,
    1.25,
    1.25,
    2.5,
    0.125,
    1.005,
    0.0,
    -4.445,
    None,
    NAN,
    125.0,
    99999999.995,
    0.0000000005,
]
COUNTRIES = [
    "Brevania",
    "Brevania",
    "Brevania",
    " Brevania",
    "BREVANIA",
    "Ålvenland",
    "Unknown",
    "L" * 51,
    None,
]
# Covers calendar boundaries, analysis cutoff dates, a non-leap-year February and hours skipped or repeated by
# daylight saving time (DST) transitions.
TIMES = [
    *(
        "2009-08-31 09:00",
        "2009-11-30 23:59:59.999999",
        "2009-12-01 00:00",
        "2010-01-03 12:00",
        "2010-02-28 10:00",
    ),
    *(
        "2010-03-14 02:30",
        "2010-03-17 02:30",
        "2010-03-18 00:00",
        "2010-11-07 01:30",
        "2010-12-09 23:59",
    ),
    *(
        "2010-12-10 00:00",
        "2011-01-02 08:00",
        "2011-03-13 02:30",
        "2011-06-13 00:00",
        "2011-10-30 12:00",
    ),
    *(
        "2011-11-06 01:30",
        "2011-11-13 12:00",
        "2011-11-13 12:00:00.000001",
        "2011-12-31 23:59",
        "2012-01-02 00:00",
    ),
]
ARRIVAL_DELAYS = [timedelta(hours=hours) for hours in (0, 0, 1, -30, 72, 400)] + [
    timedelta(hours=72, microseconds=1)
]

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
CSV_FILES = {
    "plain.csv": [
        HEADER,
        "1,20001,MUG,2,2010-03-14 02:30:00,1.25,17850.0,Brevania",
        '2, 20001 ,"TIN, 9"" ",-2,2010-03-01 10:00:00,-0.5,17850,',
        '3,,"",,2010-03-01 10:00:00,,,""',
        '4,20001,PUPPET 9",1,2010-03-01 10:00:00,1,,Brevania',
        '5,20001,"' + 'long, ""text"" ' * 2000 + '",1,2010-03-01 10:00:00,1,,Brevania',
        '6,20001,"cut off',
        '7,20001,"text"after,1,2010-03-01 10:00:00,1,,Brevania',
        "8,20001,MUG,1,2010-03-01 10:00:00,1,,Brevania,extra",
        "9,20001,MUG,two,2010-03-01 10:00:00,1,,Brevania",
        '10,20001,MUG,1,2010-03-01 10:00:00,"1,5",,Brevania',
        "11,20001,MUG,1,2010-02-30 10:00:00,1,,Brevania",
        "12,20001,MUG,1,2010-03-01 24:00:00,1,,Brevania",
        "13,20001,MUG,1,01/03/2010 10:00,1,,Brevania",
        "14,20001,MUG,1234567890123456789,2010-03-01 10:00:00,1,,Brevania",
        "15,20001,MUG, 1,2010-03-01 10:00:00,1,,Brevania",
        "16,20001,MUG,1,2010-03-01 10:00:00,1e3,,Brevania",
        "17,20001,MUG,1,2010-03-01 10:00:00,1.,NaN,Brevania",
        ",20001,MUG,1,2010-03-01 10:00:00,1,,Brevania",
        "18,20001,MUG,1,,1,,Brevania",
        "",
        HEADER,
    ],
    "shuffled.csv": [
        'Till, COUNTRY ,"Customer ID",Price,InvoiceDate,Quantity,Description,StockCode,Invoice',
        "4,Ålvenland,5,2.125,2011-12-09 23:59:59,7,CRÈME JUG,2000a,c19",
    ],
    "narrow.csv": ["Invoice,InvoiceDate", "20,2010-03-01 10:00:00"],
    "header_only.csv": [HEADER],
}


def _generate_invoice_lines(
    rng: random.Random, invoice_number: int, timestamps: list[str]
) -> list[dict]:
    invoice = rng.choice(
        ["", "", "", "", "", "", "", "C", "C", "c", "A", "a", "0" * 20]
    ) + str(invoice_number)
    customer_id = rng.choice(
        [*range(1, 30), 7, 7, 7, 7, 7, 7, 100, 2**40, None, None, None, NAN]
    )
    timestamp = rng.choice(timestamps)
    country = rng.choice(COUNTRIES)
    lines = [
        line(
            invoice,
            rng.choice(CODES if rng.random() < 0.5 else CODES[:6]),
            rng.choice(QUANTITIES if rng.random() < 0.4 else QUANTITIES[:8]),
            timestamp if rng.random() < 0.95 else rng.choice(timestamps),
            rng.choice(PRICES if rng.random() < 0.4 else PRICES[:7]),
            description=rng.choice(DESCRIPTIONS),
            customer_id=(
                customer_id if rng.random() < 0.9 else rng.choice([None, NAN, 3])
            ),
            country=country if rng.random() < 0.9 else rng.choice(COUNTRIES),
            source_sheet=rng.choice(["Year 2009-2010", "Year 2010-2011"]),
        )
        for _ in range(rng.randint(1, 9))
    ]
    duplicates = [
        {**row, "source_sheet": "Year 2010-2011"}
        for row in lines
        if rng.random() < 0.15
    ]
    nan_customer_lines = [
        {**row, "customer_id": NAN} for row in lines[:1] if row["customer_id"] is None
    ]
    return lines + duplicates + nan_customer_lines


def _generate_invoice_feed(
    rng: random.Random, stored_invoices: list[str]
) -> list[dict]:
    invoice_revisions = [
        (1, _generate_invoice_lines(rng, number, TIMES[-6:-2]))
        for number in range(500, 560)
    ]
    for invoice in rng.sample(stored_invoices, 8) + [
        lines[0]["invoice"] for _, lines in invoice_revisions[:8]
    ]:
        for revision in rng.sample([2, 3], rng.randint(1, 2)):
            invoice_revisions.append(
                (
                    revision,
                    [
                        {**row, "invoice": invoice}
                        for row in _generate_invoice_lines(rng, 0, TIMES[-8:])
                    ],
                )
            )
    messages = [
        {
            **row,
            "revision": revision,
            "sent_at": row["invoicedate"] + rng.choice(ARRIVAL_DELAYS),
        }
        for revision, lines in invoice_revisions
        for row in lines
    ]
    future_dated_message = {
        **line("600", at="2012-06-01 00:00"),
        "revision": 1,
        "sent_at": datetime(2011, 3, 1),
    }
    messages += [future_dated_message, {**future_dated_message, "invoice": "C601"}]
    messages_with_ids = [
        {**message, "message_id": 2**32 + index}
        for index, message in enumerate(messages)
    ]
    delivered_messages = messages_with_ids + rng.choices(messages_with_ids, k=40)
    rng.shuffle(delivered_messages)
    return delivered_messages


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = [
        row
        for number in range(160)
        for row in _generate_invoice_lines(rng, number, TIMES)
    ]
    sheet_rows = [
        row
        for number in range(200, 250)
        for row in _generate_invoice_lines(rng, number, TIMES)
    ]
    rng.shuffle(lines)
    descriptions = [
        "RED MUG",
        "RUGGED MAT",
        "rug",
        None,
        "Crème (pair)",
        "WIND-UP TOY",
        "A+B",
        "TEA  POT",
        "ÉRUG 2RUG",
    ]
    keywords = [
        "RUG",
        "mug",
        "MUG",
        "CRÈME",
        "creme",
        "(pair)",
        "wind-up",
        "+",
        "tea pot",
        "MAT",
        "a.b",
        "\\E",
    ]
    return {
        "invoice_lines": lines,
        "sheet_first_year": sheet_rows[: len(sheet_rows) * 2 // 3],
        "sheet_second_year": [
            row for row in sheet_rows[len(sheet_rows) // 3 :] if rng.random() < 0.9
        ],
        "export_lines": [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for file_name, csv_lines in CSV_FILES.items()
            for line_no, text in enumerate(csv_lines, 1)
        ]
        + [
            {
                "file_name": "headless.csv",
                "line_no": 2,
                "line_text": CSV_FILES["plain.csv"][1],
            }
        ],
        "invoice_feed": _generate_invoice_feed(
            rng, sorted({row["invoice"] for row in lines})
        ),
        "product_register": [
            {
                "product_key": 40 - 3 * index,
                "stock_code": code,
                "description": description,
                "category": category,
            }
            for index, (code, description, category) in enumerate(
                zip(
                    ["never sold", "POST", *CODES[1:]],
                    descriptions,
                    ["kitchen", *[None] * 8],
                )
            )
        ],
        "customer_register": [
            {"customer_key": -1, "customer_id": "UNKNOWN", "country": "Unknown"},
            {"customer_key": 90, "customer_id": "7", "country": "Ålvenland"},
            *(
                {"customer_key": 2 * n, "customer_id": str(n), "country": "Brevania"}
                for n in range(1, 20)
            ),
        ],
        "category_rules": [
            {
                "rule_id": 50 - index,
                "keyword": keyword,
                "category": f"group {index % 5}",
                "priority": index % 2,
            }
            for index, keyword in enumerate(keywords)
        ],
    }
