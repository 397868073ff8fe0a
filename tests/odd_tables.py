"""Generate a small dataset in which nearly every row is an edge case.

All names and malformed lines are synthetic. Values are sampled from small pools, so nulls,
duplicates and ties are frequent.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from salesflow.sources.tables import SCHEMAS
from tests.support import arrow_table, make_store_line

TABLE_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, user_id bigint, value double",
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}

NAMES = [
    None,
    "",
    " ",
    "Ana",
    "ana",
    " Ana ",
    "Anna",
    "José",
    "José",
    'A, "B"',
    "Bia 🌻",
]
BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(1984, 2, 29),
    date(1994, 3, 10),
    date(2071, 6, 2),
]
CUSTOMERS = [None, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, -5, 2**62]
PRODUCTS = [None, 1, 1, 1, *range(2, 15), -3, 2000008999892]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "0.01", "0.02", "-0.01", "10", "10", "10", "10.05", "12.5", "15", "20"],
    ),
    *map(Decimal, ["-10", "45", "-250", "999.99", "12000"]),
]
DAYS = [
    None,
    *map(date.fromisoformat, ["2000-01-01", "2014-02-28", "2024-01-31", "2024-02-01"]),
    *map(date.fromisoformat, ["2024-02-28", "2024-02-29", "2024-03-10", "2024-06-15"]),
    *map(date.fromisoformat, ["2024-09-30", "2024-10-01", "2024-11-03", "2024-11-30"]),
    *map(date.fromisoformat, ["2024-12-01", "2042-03-15"]),
]
DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 2.5, 24, 168, 191.99, 192, 900, -1)
]

EDGE_CASE_STORE_LINES = [
    "",
    " ",
    " " * 31,
    "TRAILER",
    make_store_line(1)[:-1],
    make_store_line(1) + " ",
    make_store_line(1) * 40,
    make_store_line(1) + " " * 31,
    "🎁" * 31 + make_store_line(2),
    "00001;00002|00003\t00000450,20240229",
    "0001;000002;00003;00000450;20240229",
    "    7+0001-0001-000015020240229",
    "7     1    2     250   20240301",
    "1.5  1e3  0x1F 1 2     20230229",
    "\t00011\t   +-001       +00000101",
    "٣٣٣٣٣00001000010000100020241301",
    "🎁000100001000010000100015821010",
    "0000100001000019999999999991231",
    "\ufeff" + make_store_line(3),
    "\ufeff" + make_store_line(3)[1:],
]
EDGE_CASE_CUSTOMER_LINES = [
    "1,Ana,1984-02-29",
    "1,Ana,1984-02-29",
    "1, Ana ,1984-2-29",
    "",
    "   ",
    "\t",
    '"2","Souza, Bia",1983-02-29',
    ' 3 ,"Caio \\"Kai\\" Lima",1990-01-01,extra',
    "9,Odd\uffffLetter,1990-01-01",
    "+4,,",
    "5",
    "6, ",
    ",,",
    '7,"",0000-01-01',
    "#8,Davi,01/02/1990",
    "9223372036854775808,Too Large, 1990-01-01",
    "4294967297,José 🌻,1990-01-01",
    "cliente_id,nome,data_nascimento",
]
LAYOUT_FIELDS = [
    ("a", "venda_id", 1, 3, 0, ""),
    ("a", "cliente_id", 4, 20, 0, ""),
    ("a", "produto_id", 24, 2, 0, ""),
    ("a", "valor", 26, 6, 2, ""),
    ("a", "data_venda", 32, 10, 0, "yyyy-MM-dd"),
    ("A/01", "data_venda", 1, 8, 0, "ddMMyyyy"),
    ("A/01", "memo", 9, 2, 0, ""),
    ("A/01", "cliente_id", 13, 2, 0, ""),
    ("A/01", "valor", 15, 5, 3, ""),
    ("fine", "cliente_id", 1, 2, 0, ""),
    ("fine", "valor", 3, 12, 8, ""),
    ("unused", "valor", 1, 9, 60, ""),
    ("unused", "data_venda", 0, 6, 0, "yyMMdd"),
]
WIDE_LINES = [
    (f"001{1:020d}010010002024-02-29", "a"),
    (f"002{2**63 - 1:020d}01-000012024-2-29 ", "a"),
    (f"003{2**63:020d}0x      2023-02-29", "a"),
    (f"004{4294967297:020d}010010002024-01-01", "a"),
    ("", "a"),
    ("29022024🎁ã  0100005", "A/01"),
    ("31042024xx  02-0005", "A/01"),
    ("01012024xx  0300004", "A/01"),
    ("01012024xx  0300005", "A/01"),
    ("01012024xx  030000", "A/01"),
    ("01012024xx  0300005", "A"),
    ("anything", ""),
    ("77000000499999", "fine"),
    ("78123412345678", "fine"),
    ("\ufeff78123412345678", "fine"),
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def generate_arrival_time(day: date | None) -> datetime:
        day = day if day and day.year == 2024 else date(2024, 5, 5)
        return datetime.combine(day, datetime.min.time()) + choice(DELAYS)

    def generate_sale_fields() -> tuple:
        return choice(CUSTOMERS), choice(PRODUCTS), choice(AMOUNTS), choice(DAYS)

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rng.sample(rows, len(rows) // 8), len(rows) * 9 // 8)

    sale_ids = [None] * 12 + [*range(-70, 200), 2**24, 2**44 - 1, 2**44, 2**61]
    sale_fields = (generate_sale_fields() for _ in range(400))
    sales = [
        (choice(sale_ids), *fields, generate_arrival_time(fields[3]))
        for fields in sale_fields
    ]
    sales.append(
        (201, 2, 2, Decimal("99999999.99"), date(2024, 7, 1), datetime(2025, 1, 1))
    )
    customer_updates = [
        (
            number,
            rng.randint(1, 8),
            rng.random() < 0.3,
            choice(NAMES[:5]),
            choice(BIRTH_DATES[:2]),
        )
        + (generate_arrival_time(choice(DAYS)), generate_arrival_time(choice(DAYS)))
        for number in range(60)
    ]
    sale_corrections = [
        (
            number,
            rng.randint(180, 210),
            rng.random() < 0.3,
            *generate_sale_fields(),
            generate_arrival_time(DAYS[3]),
        )
        for number in range(50)
    ]
    customer_ids = [None, 2, 3, 4, 5, *range(20, 40)]
    floats = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        -4.0,
        1.5,
        2.0,
        2.25,
        3.0,
    ]
    return {
        "vendas": shuffle_with_duplicates(sales),
        "vendas_next_year": [row[:5] for row in sales[::7]],
        "vendas_fixes": shuffle_with_duplicates(sale_corrections),
        "vendas_reviews": [
            (sale_id, rng.random() < 0.3, generate_arrival_time(choice(DAYS)))
            for sale_id in range(150, 220)
        ],
        "clientes": shuffle_with_duplicates(
            [
                (choice(customer_ids), choice(NAMES), choice(BIRTH_DATES))
                for _ in range(64)
            ]
        ),
        "clientes_updates": shuffle_with_duplicates(customer_updates),
        "clientes_csv": _files_to_line_rows(
            {1: ["cliente_id,nome,data_nascimento", *EDGE_CASE_CUSTOMER_LINES]}
        ),
        "clientes_wide_csv": _files_to_line_rows(
            {
                1: ["cliente_id,nome,data_nascimento", *EDGE_CASE_CUSTOMER_LINES],
                2: ["cliente_id,data_nascimento,nome", "3,1990-01-01,Eva"],
                3: ["", "2,After A Blank Header,"],
                4: ["2,Not A Customer,1990-01-01"],
                5: ["\t", "77,After A Tab,"],
            }
        ),
        **_generate_store_deliveries(rng),
        "layout_fields": LAYOUT_FIELDS,
        "vendas_wide_txt": [
            (1, line_number, *line) for line_number, line in enumerate(WIDE_LINES, 1)
        ],
        "events": [(i % 50, choice(CUSTOMERS), choice(floats)) for i in range(60)]
        + [(7, 1, 1e300)],
        "orders": [
            (key, choice(floats), choice([None, generate_arrival_time(choice(DAYS))]))
            for key in range(120)
        ],
    }


def _generate_store_deliveries(rng: Random) -> dict[str, list[tuple]]:
    def generate_lines(count: int) -> list[str]:
        return [
            make_store_line(
                rng.randint(1, 30),
                rng.randint(1, 9),
                rng.randint(1, 4),
                rng.choice([1, 2, -1, 1000, 1005, 1500, 2000, 90000]),
                rng.choice(DAYS[1:8]).strftime("%Y%m%d"),
            )
            for _ in range(count)
        ]

    batch = generate_lines(4)
    lines_by_file = {
        1: generate_lines(60) + EDGE_CASE_STORE_LINES,
        2: batch,
        3: batch,
        4: batch[::-1],
        5: ["junk"],
    }
    # File 7 is missing from feed_files, and file 8 has gaps in its line numbers.
    line_rows = _files_to_line_rows({**lines_by_file, 7: generate_lines(2)}) + [
        (8, 3 * n + 2, line) for n, line in enumerate(batch)
    ]
    file_names = {
        1: "a.txt",
        2: "b.txt",
        3: "b.txt",
        4: "B.txt",
        5: "a.txt",
        6: "b.txt",
        8: "B.txt",
    }
    arrival_days = {1: 1, 2: 9, 3: 9, 4: 20, 5: 25, 6: 28, 8: 2}
    deliveries = [
        (file_id, name, datetime(2024, 1, arrival_days[file_id]))
        for file_id, name in file_names.items()
    ]
    return {"vendas_txt": line_rows, "feed_files": deliveries}


def _files_to_line_rows(lines_by_file: dict[int, list[str]]) -> list[tuple]:
    rows = [
        (file_id, n, line)
        for file_id, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    return rows[::-1]
