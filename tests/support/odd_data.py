"""A small retail dataset in which nearly every row is an edge case.

All names, numbers and malformed lines are synthetic test data.
"""

import random
import shutil
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [None, -1, 0, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 2**62]
CUSTOMER_KEYS = [
    None,
    "",
    " ",
    "KN1",
    "KN1",
    "kn1",
    " KN1",
    "KN2",
    "KN3",
    "KN4",
    "KKNN5",
    "ERXKN2",
    "ERXKN3",
    "É",
    "é",
    "ab",
]
NAMES = [
    None,
    "",
    " Ann ",
    "\tBo",
    "Straße",
    "\u00a0Cy",
    "ΟΔΟΣ",
    "İl",
    "😀" * 12,
    "\uffff",
    'O"Neil',
    "x" * 3000,
]
CODES = [None, "", "M", " m ", "S", "s", "F", "n/a", "N/A", "Married", "X", "\tM"]
US_DATES = [
    *(
        None,
        "",
        "3/1/2025",
        " 03/01/2025 ",
        "12/31/2024",
        "2/30/2024",
        "2/29/2024",
        "1/1/25",
    ),
    *("2025-01-01", "1/1/2030"),
]
DATES = [
    *(
        None,
        "",
        "2024-01-01",
        " 2025-06-30 ",
        "2025-01-01",
        "2023-12-31",
        "2024-02-30",
        "0000-00-00",
        "2024-1-1",
    ),
    *(
        "2001-01-01",
        "1999-12-31",
        "2026-01-02",
        "2024",
        "2024-03-01\n",
        "\t2024-03-01",
        "2024-07-01",
        "2025-07-01",
    ),
]
DATES_AND_TIMES = [*DATES, "2024-05-06T07:08:09", " 2024-05-06 07:08"]
AMOUNTS = [
    *(
        None,
        "",
        "0",
        "-0.004",
        "0.005",
        "-2.675",
        " 50.00 ",
        "100.01",
        "+7",
        ".5",
        "5.",
        ".",
        "1e3",
        "1,5",
        "$2",
    ),
    *("99999999.99", "99999999.995", "\t3", "NaN", "1200"),
]
QUANTITIES = [
    None,
    "",
    "0",
    "1",
    "1",
    "-3",
    "+2",
    " 7 ",
    "007",
    "2 pcs",
    "1.0",
    "2147483647",
    "2147483648",
]
CATEGORIES = [None, "", "Toys", "toys", " Toys ", "A/B", "100%", "Café"]
RESCUED = [
    *(
        None,
        None,
        None,
        "",
        "not json",
        "[1]",
        '{"a":1} and more',
        "{'a':1}",
        "{}",
        '{"a":null,"a":2,"B":{"c":[1]}}',
    ),
    *(
        '{"Sls_Sales":"5","SLS_SALES":" 6"}',
        '{"SLS_SALES":7,"sls_Sales":"8","sls_channel":1}',
        '{"sls_channel":"wéb"}',
    ),
]
TIMESTAMPS = [
    datetime(*day, tzinfo=UTC) + timedelta(microseconds=offset)
    for day in ((2023, 7, 1), (2024, 7, 1), (2025, 1, 1), (2025, 7, 1), (2025, 12, 1))
    for offset in (-1, 0, 3_600_000_000)
]

LOG_SPECS = {
    "crm_customer": (
        160,
        [
            IDS + list(range(10, 40)),
            CUSTOMER_KEYS,
            NAMES,
            NAMES,
            CODES,
            CODES,
            US_DATES,
        ],
    ),
    "erp_customer": (60, [CUSTOMER_KEYS, DATES, CODES]),
    "crm_products": (70, [IDS, NAMES, CATEGORIES, AMOUNTS]),
    "crm_sales": (
        400,
        [
            CUSTOMER_KEYS,
            [None, "1", "001", *"2345678"],
            [*IDS, 99],
            [*IDS, 99],
            DATES,
            AMOUNTS,
            QUANTITIES,
        ],
    ),
    "crm_web_orders": (
        80,
        [CUSTOMER_KEYS, [None, "1", "001"], AMOUNTS, DATES_AND_TIMES],
    ),
}

_CUSTOMER_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
_SALES_HEADER = "sls_ord_num,sls_line_item_id,sls_cust_id,sls_prd_id,sls_order_dt,sls_sales,sls_quantity"

# Each entry is (path relative to the landing directory, modification year, arrival year, content).
FILES = [
    ("crm_customer/empty.csv", 2022, 2022, ""),
    ("crm_customer/blank.csv", 2022, 2022, "\ufeff \r\n\t\n"),
    (
        "crm_customer/z first.csv",
        2023,
        2023,
        f"{_CUSTOMER_HEADER}\n1,KN1, Ann ,Lee,M,n/a,3/1/2025\n2,KN2,Bo,,S,,x\n,KN0\n",
    ),
    (
        "crm_customer/_a+b%20[1]@é*.csv",
        2024,
        2024,
        '\ufeff\r\n"cst_key","cst_id","Cst_Gndr","zone","Émile"\r\n"KN3"," 003 ","F","a ""b"", c","\\ü"\r\n'
        '"cst_key","cst_id","Cst_Gndr","zone","Émile"\r\n  \r\n"",4,,,,,six,,eight,9,ten\r\nKN5\r\nKN6,6x',
    ),
    (
        "crm_customer/day=1/.late.csv",
        2019,
        2025,
        f'{_CUSTOMER_HEADER}\n01,KN9,Old,Name,S,F,1/1/2019\n+7,,Gé,"a,b",m,M,\n',
    ),
    ("crm_customer/header.csv", 2025, 2025, _CUSTOMER_HEADER),
    (
        "erp_customer/a.csv",
        2023,
        2024,
        "CID,BDATE,GEN\nKN1,1960-02-29,Female\nERXKN1,1950-01-01,F\n,2000-01-01,M\n",
    ),
    ("erp_customer/b.csv", 2023, 2025, "GEN,CID,bdate\nMale,KN2,1990-01-01\nF,KN1,\n"),
    (
        "crm_products/a.csv",
        2023,
        2023,
        "product_id,product_name,category,unit_price\n"
        + "".join(
            f'{product_id},Item,"{category}",{product_id}.5\n'
            for product_id, category in enumerate(
                [
                    *CATEGORIES[1:],
                    "007",
                    "a=b",
                    "{x}",
                    "__HIVE_DEFAULT_PARTITION__",
                    "__OTHER__",
                    "ü" * 400,
                    "..",
                    " ",
                ]
            )
        ),
    ),
    (
        "crm_products/b.csv",
        2025,
        2025,
        "product_id,category\n,Toys\n1,Games\n1,Games\n",
    ),
    (
        "crm_sales/a.csv",
        2023,
        2023,
        f"{_SALES_HEADER}\nA,1,1,1,2024-01-01,1500,2\nA,2,2,1,2023-01-01,5,1\nB,,1,1,,,\n,1\n",
    ),
    (
        "crm_sales/b.csv",
        2024,
        2024,
        f"{_SALES_HEADER},channel\nA,2,7,1,2024-02-01,2000,0,web\nC,1,3,9,2025-01-01,n/a,1\n",
    ),
    (
        "crm_sales/c.csv",
        2001,
        2025,
        f"{_SALES_HEADER}\nA,1,2,2,2020-01-01,1,1\nD,1,1,1,2024-06-01,3,1\nD,1,1,1,2024-06-01,3,1",
    ),
    ("crm_web_orders/nameless.json", 2022, 2022, '{}\n{"cut":\n[1]\n'),
    (
        "crm_web_orders/a.json",
        2023,
        2024,
        '\ufeff{"sls_order_id":"W1","sls_line_item_id":1,"sls_amount":1.50}\r\n\n{"sls_create_date":null}\n',
    ),
    (
        "crm_web_orders/b.json",
        2025,
        2025,
        ' { "sls_order_id" : "" , "sls_amount" : -0 , "b" : {"x" : [1, 2.0e3, "}\\""]} , '
        '"a":"\\u00e9\\n", "n":null } \n'
        '{"sls_order_id":"W2"} {"sls_order_id":"W3"}\n{"sls_order_id":"W4",}\n[{"sls_order_id":"W5"}]\n'
        "{'sls_order_id':'W6'}\n"
        '{"sls_order_id":"W7","x":NaN}\n{"Sls_Order_Id":"W8"}\n{"sls_order_id":"W9","sls_am\n'
        '{"sls_order_id":12345678901234567890.10,"sls_line_item_id":true,"sls_amount":[ ],"":1E5}',
    ),
    (
        "store_receipts/a.csv",
        2023,
        2023,
        "sale_id,customer_id,sale_date,amount\nR1,1,2024-01-01,5\nR2,7,x,2.005\nR3,2,,1\n",
    ),
    (
        "store_receipts/b.csv",
        2024,
        2024,
        "amount,customer_id,sale_id\n0,1,R1\n3,007,R4\n4,1,R4\n9,55,R5\n9,1,\n,1,R6\n",
    ),
]


def write_edge_case_tables(output_dir, sample_dir):
    """Write the edge-case tables using the sample dataset's schemas and configs, and return the output directory."""
    rng = random.Random(7)
    for table_name, (row_count, value_pools) in LOG_SPECS.items():
        rows = [
            (*(rng.choice(pool) for pool in value_pools), *_random_system_values(rng))
            for _ in range(row_count)
        ]
        _write(output_dir, sample_dir, table_name, rows + rows[::5])
    files = [
        (
            f"landing/{path}",
            _timestamp_in_year(modified_year),
            _timestamp_in_year(arrival_year),
            content,
        )
        for path, modified_year, arrival_year, content in FILES
    ]
    _write(output_dir, sample_dir, "landing_files", files)
    for layer in ("bronze", "silver", "gold"):
        shutil.copyfile(
            f"{sample_dir}/{layer}_config.parquet",
            output_dir / f"{layer}_config.parquet",
        )
    return str(output_dir)


def _random_system_values(rng):
    file_time = rng.choice(TIMESTAMPS)
    path = rng.choice(
        [None, f"loaded/{file_time:%Y%m%d%H}.csv", f"loaded/{rng.randrange(40)}.csv"]
    )
    return rng.choice(RESCUED), rng.choice(TIMESTAMPS), {"file_path": path}, file_time


def _timestamp_in_year(year):
    return datetime(year, 9, 1, microsecond=123_456, tzinfo=UTC)


def _write(output_dir, sample_dir, table_name, rows):
    schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, output_dir / f"{table_name}.parquet")
