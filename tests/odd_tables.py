"""Small, fully synthetic test datasets with far more data quality issues than real data."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_RAW_FIELDS = [
    ("invoiceno", pa.string()),
    ("stockcode", pa.string()),
    ("description", pa.string()),
    ("quantity", pa.int32()),
    ("invoicedate", pa.string()),
    ("unitprice", pa.float64()),
    ("customerid", pa.float64()),
    ("country", pa.string()),
]
_TEXT_FIELDS = [
    ("file_name", pa.string()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
SCHEMAS = {
    "retail_lines": _RAW_FIELDS,
    "retail_earlier": _RAW_FIELDS,
    "retail_feed": [
        ("message_id", pa.int64()),
        ("sent_at", pa.timestamp("us")),
        *_RAW_FIELDS,
    ],
    "source_csv_lines": _TEXT_FIELDS,
    "export_csv_lines": [("export_date", pa.date32()), *_TEXT_FIELDS],
    "description_labels": [
        ("label_id", pa.int64()),
        ("description", pa.string()),
        ("is_junk", pa.bool_()),
    ],
}

_NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
EDGE_CASE_VALUES = {
    "invoiceno": [
        None,
        "",
        " 200001 ",
        " C200001",
        "c200002",
        "A200003",
        "C2000",
        "200001\t",
    ],
    "stockcode": [
        *[
            None,
            "",
            "00000",
            "10001a",
            "10001BL",
            "10001bl",
            "100012",
            "100012a",
            "Z10001",
        ],
        *[
            "Z10001b",
            " 10001",
            "10001 ",
            "SHIP",
            "1000",
            "１０００１",
            "10001é",
            "😀10001AB",
        ],
    ],
    "description": [
        *[
            None,
            "",
            " ",
            "?",
            "??",
            "'?'",
            '"?"',
            " ?",
            "'",
            "No Description",
            "oak tray ",
        ],
        *[
            '7" FRAME, RED',
            "L\\R",
            "ENDS IN \\",
            '\\"',
            "#1 TRAY",
            "PIÑATA",
            "piñata",
            "PINATA",
        ],
        *[
            "OAK TRAY 😀",
            "OAK TRAY 😀😀😀",
            "\uffee",
            "LONG " * 450,
            "LONG " * 449 + "LUNG",
        ],
    ],
    "quantity": [None, 0, -1, -(2**31), 2**31 - 1, 10_000],
    "invoicedate": [
        *[None, "", "3/4/2024", "3/4/2024  9:05", " 3/4/2024 9:05", "3/4/2024 9:05 PM"],
        *[
            "03/04/2024 09:05:07",
            "3/4/2024 9:5",
            "3/4/24 9:05",
            "2/30/2024 9:05",
            "2/29/2024 0:00",
        ],
        *[
            "13/4/2024 9:05",
            "3/4/2024 24:00",
            "2024-03-04 09:05:00",
            "12/31/1969 23:59:59",
        ],
        *[
            "3/10/2024 2:30",
            "2/29/1900 1:00",
            "1/2/0224 3:04",
            "12/31/9024 23:59",
            "3/4/2024 9:60",
        ],
    ],
    "unitprice": [None, 0.0, -0.0, -2.5, 1e-9, 0.1, 12_345_678.9, *_NON_FINITE_VALUES],
    "customerid": [
        *[
            None,
            0.0,
            0.4,
            -0.9,
            -1.0,
            20001.9,
            42.0,
            2.0**31,
            2.0**31 - 0.5,
            -(2.0**31) - 0.5,
        ],
        *[-(2.0**31) - 1, *_NON_FINITE_VALUES],
    ],
    "country": [None, "", " Veldmark ", "veldmark", "Isles, The", "Ühlmark"],
}

_PRODUCT_NAMES = [
    "OAK TRAY",
    "OAK TRAYS",
    "OAK TARY",
    "ELM BOWL",
    "ELM BOWL XL",
    "TIN MUG",
    "TIN JUG",
]

_RAW_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
_RAW_FILES = {
    "plain.csv": [
        _RAW_HEADER,
        "200001,10001,OAK TRAY,2,3/4/2024 9:05,2.5,20001.0,Veldmark",
        "200001,10001,OAK TRAY,2,3/4/2024 9:05,2.5,20001.0,Veldmark",
        "200002,10002,TIN MUG,+3,3/4/2024 9:06,1e2,,Veldmark",
    ],
    "shop 1+2 (50%) ü.csv": [
        _RAW_HEADER.upper(),
        'C200003,10001a,"7"" FRAME, RED",-1,3/4/2024 9:05,.5,20001.9,"Isles, The"',
        ' 200004 , 10001,ENDS IN \\,"4",3/4/2024,5.,0.0, Veldmark ',
        "",
        ",,,,,,,",
        '"","","","","","","",""',
        "#200005,10001",
        "200006,10001,TRAY, OAK,2,3/4/2024 9:05,2.5,20001.0,Veldmark",
        "200007,10001,?,2.5,3/4/2024 9:05,tbc,guest,Veldmark",
        "200008,10001,A,4000000000,3/4/2024 9:05,2.5,20001.0,Veldmark",
        "200009,10001,A, 7,3/4/2024 9:05,2.5,20001.0,Veldmark",
        "200010,10001,A,７,3/4/2024 9:05,2.5,20001.0,Veldmark",
        "200011,10001,A,-2147483648,3/4/2024 9:05,2.5d,20001.0,Veldmark",
        '200012,10001,7" FRAME,1,3/4/2024 9:05,2.5,0x10,Veldmark',
        '200013,10001,"NEVER CLOSED,1,3/4/2024 9:05,2.5,20001.0,Veldmark',
        "200014,10001,A,1,3/4/2024 9:05,NaN,Infinity,Veldmark",
        _RAW_HEADER,
    ],
    "_wide.txt": [
        _RAW_HEADER + ",Note",
        "1,2,3,4000000000,5,6,7,8,99999999999999999999",
    ],
    "header_only.csv": [_RAW_HEADER],
    "blank_lines.csv": ["", "200015,10001", "   ", "\t", "", "200016,10001"],
}

_CLEAN_HEADER = (
    "description,customerid,country,timestamp,invoiceno,quantity,unitprice,stockcode"
)
_CLEAN_RECORD = "OAK TRAY,00000,Veldmark,2022-03-04T09:07:00.000Z,200001,2,2.5,00000"
_EXPORTS = [
    {"a.csv": [_CLEAN_HEADER, _CLEAN_RECORD]},
    {
        "a.csv": [_CLEAN_HEADER, _CLEAN_RECORD, "", _CLEAN_RECORD, ",,,,,,,"],
        "b.csv": [
            "Item,Customer",
            '" 7"" L\\R, RED ",42,,2022-03-04T23:59:59.125Z,A1,-9,1.0E7,1',
        ],
        "b.csv.tmp": [_CLEAN_HEADER, "cut o"],
        "header_only.csv": [_CLEAN_HEADER],
    },
    {
        "a.csv": [_CLEAN_HEADER, _CLEAN_RECORD],
        "b.csv": [_CLEAN_HEADER, _CLEAN_RECORD + ",surplus"],
    },
    {"a.csv": [_CLEAN_HEADER, _CLEAN_RECORD.removesuffix(",00000")]},
    {"a.csv": [_CLEAN_HEADER, _CLEAN_RECORD.replace("03-04", "02-30")]},
    {"a.csv": [_CLEAN_HEADER, _CLEAN_RECORD.replace("2022", "0000")]},
    {"a.csv": [_CLEAN_HEADER, _CLEAN_RECORD.replace("T09:07:00.000Z", " 09:07:00")]},
    {"a.csv": [_CLEAN_HEADER, _CLEAN_RECORD, _CLEAN_RECORD.replace(",2,", ",2.0,")]},
    {"a.csv": [_CLEAN_HEADER, _CLEAN_RECORD.replace("2.5", "NaN")]},
    {"a.csv": [_CLEAN_HEADER, _CLEAN_RECORD, "   "]},
    {"a.csv": ["", _CLEAN_HEADER, _CLEAN_RECORD]},
    {"writer.log": ["export started"]},
]


def generate_edge_case_lines(count: int, seed: int = 1) -> list[dict]:
    """Generate raw invoice lines with about 10% edge-case values, plus some duplicate rows."""
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        invoice = rng.randrange(60)
        product = rng.randrange(7)
        is_cancelled = rng.random() < 0.1
        valid_line = {
            "invoiceno": f"{'C' if is_cancelled else ''}{200001 + invoice % 50}",
            "stockcode": str(10001 + product),
            "description": _PRODUCT_NAMES[
                product - (rng.random() < 0.02 and product % 3 > 0)
            ],
            "quantity": rng.choice([1, 1, 2, 3, 6, 12, 48])
            * (-1 if is_cancelled else 1),
            "invoicedate": f"{1 + invoice % 5}/{1 + invoice % 9}/2024 {invoice % 24}:30",
            "unitprice": rng.choice([1.0, 1.0, 1.0, 1.1, 10.0]) * (1 + product),
            "customerid": 20001.0 + invoice % 7,
            "country": "Veldmark" if invoice % 3 else "Belquist",
        }
        lines.append(
            {
                name: (
                    rng.choice(EDGE_CASE_VALUES[name]) if rng.random() < 0.1 else value
                )
                for name, value in valid_line.items()
            }
        )
    return lines + lines[: count // 20]


def generate_edge_case_messages(count: int, seed: int = 2) -> list[dict]:
    """Generate out-of-order edge-case messages with corrections, new products and duplicates."""
    rng = random.Random(seed)
    messages = []
    for message_id, line in enumerate(generate_edge_case_lines(count, seed)):
        hours = rng.choice([0, 1, 30, 900])
        microseconds = rng.choice([0, 500])
        delay = timedelta(hours=hours, microseconds=microseconds)
        overrides = (
            {"stockcode": f"9000{message_id % 3}b"} if message_id % 10 == 0 else {}
        )
        messages.append(
            {
                "message_id": message_id,
                "sent_at": datetime(2024, 3, 3, 2, 45) + delay,
                **line,
                **overrides,
            }
        )
    messages += rng.sample(messages, count // 5)
    rng.shuffle(messages)
    return messages


def _text_rows(files: dict[str, list[str]], **extra_columns) -> list[dict]:
    return [
        {**extra_columns, "file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_edge_case_dataset(folder: Path) -> str:
    """Write a dataset with edge-case rows in every table."""
    lines = generate_edge_case_lines(1_500)
    january_lines = [
        line for line in lines if (line["invoicedate"] or "").startswith("1/")
    ]
    february_lines = [
        line for line in lines[:700] if (line["invoicedate"] or "").startswith("2/")
    ]
    labels = [(name, False) for name in _PRODUCT_NAMES] + [
        (None, True),
        ("?", True),
        ("", None),
    ]
    return write_dataset(
        folder,
        retail_lines=lines,
        retail_earlier=[
            *january_lines,
            *february_lines,
            lines[0] | {"invoicedate": "1/5/2042 9:00"},
        ],
        retail_feed=generate_edge_case_messages(300),
        source_csv_lines=_text_rows(_RAW_FILES),
        export_csv_lines=[
            row
            for day, files in enumerate(_EXPORTS, start=1)
            for row in _text_rows(files, export_date=date(2022, 5, day))
        ],
        description_labels=[
            {"label_id": label_id, "description": text, "is_junk": is_junk}
            for label_id, (text, is_junk) in enumerate(labels)
        ],
    )
