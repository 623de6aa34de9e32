"""Synthetic test data: edge-case tables, malformed roster CSVs and hand-built workbooks.

All names, sites and amounts are fictional. The tables are small but skewed: one site, one order id, one lot id,
one supplier name and one group of duplicates each account for about a third of their table's rows.
"""

import io
import math
import random
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sitegauge.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

KNOWN_SITES = [
    "Nordwerk",
    "Südhafen",
    "SÜDHAFEN",
    'Dock "2", Ost',
    "工場 一",
    "a/b:c%",
    "W" * 300,
    "X",
]
EDGE_CASE_SITES = [
    None,
    "",
    " ",
    "NA",
    "null",
    " nordwerk ",
    "Su\u0308dhafen",
    "Nordwek",
    "Nordwerkk",
    "Nordwark",
    "工場 二",
    "two\nlines",
    "back\rup",
    "#1\\",
    "tab\t_x0041_ <&>",
    "\U0001f3ed",
    "～",
    "W" * 299,
    "12",
    "=1+1",
]
INVALID_DATES = [
    "31.01.2025",
    "2024-02-30",
    "tbd",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-1-5",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05 10:00",
    "0000-01-01",
    "２０２４-01-05",
]
EDGE_CASE_DATES = [
    "2024-02-29",
    "2024-03-31 02:30:00",
    "2024-10-27 02:30:00",
    "2024-12-30",
    "2024-12-31 23:59:59",
    "2025-01-01",
    "2025-11-02",
    "2025-12-02",
    "2025-12-31 23:59:59",
    "2026-01-01",
    "2026-01-01 00:00:01",
    "2026-02-03",
]
EDGE_CASE_COSTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -12.5,
    1.0,
    9999.99,
    0.000125,
    7_654_321_012.34,
]


def _make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[data_type])
        for column, data_type in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_make_arrow_table(rows, ddl), ddl)


def make_uploads_df(spark: SparkSession, **contents: bytes) -> DataFrame:
    """Create a DataFrame of files that share the same upload timestamp."""
    return make_df(
        spark,
        [(name, datetime(2026, 1, 1), data) for name, data in contents.items()],
        "staff_files",
    )


def change(
    change_id: int, row_id: int | None, op: str, day_offset: float, *values: object
) -> tuple:
    """Build a CDC record whose event and arrival times are both ``day_offset`` days after 2026-01-01."""
    timestamp = datetime(2026, 1, 1) + timedelta(days=day_offset)
    return change_id, row_id, op, timestamp, timestamp, *(values or [None] * 4)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, []), ddl),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(output_dir)


def make_text_cell(address: str, text: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def make_number_cell(address: str, number: object) -> str:
    return f'<c r="{address}"><v>{number}</v></c>'


_HEADER_CELLS = (
    make_text_cell("A1", "supplier_id")
    + make_text_cell("B1", "name")
    + make_text_cell("C1", "listed_on")
)
SUPPLIER_HEADER = f'<row r="1">{_HEADER_CELLS}</row>'


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook with ``rows_xml`` in its first sheet, which is stored after a sheet readers should ignore."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def make_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="r{i}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'

    ignored_rows_xml = f'{SUPPLIER_HEADER}<row r="2">{make_number_cell("A2", 666)}{make_text_cell("B2", "Wrong tab")}</row>'
    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rel_namespace}"><sheets><sheet name="New" sheetId="2" r:id="r1"/>'
            '<sheet name="Old" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData>{ignored_rows_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_supplier_workbook(*suppliers: tuple[int, str]) -> bytes:
    rows = [
        f'<row r="{row_number}">{make_number_cell(f"A{row_number}", supplier_id)}{make_text_cell(f"B{row_number}", name)}</row>'
        for row_number, (supplier_id, name) in enumerate(suppliers, 2)
    ]
    return make_workbook(SUPPLIER_HEADER + "".join(rows))


class EdgeCaseTableGenerator:
    """Generates edge-case data for all input tables from a random seed."""

    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        outlier_ids = [-5, -64, 2**40, 2**62]
        orders = [(self._id(900), *self._order()) for _ in range(1200)] + [
            (n, *self._order()) for n in outlier_ids
        ]
        return write_tables(
            output_dir,
            work_orders=self._with_copies(
                orders + [(3, "Nordwerk", "2024-05-06", None, 250.0)] * 500
            ),
            production_lots=self._with_copies(
                [(self._id(700), *self._lot()) for _ in range(900)]
            ),
            site_teams=[
                (n, f"Team {n}", site)
                for n, site in enumerate([*KNOWN_SITES, None, "Nordwerk", "Idle"])
            ],
            staff=self._with_copies(
                [(self._id(60), "A. Person", self._site()) for _ in range(60)]
            ),
            supplier_list=self._with_copies(self._suppliers()),
            staff_files=self._uploads(
                "csv",
                self._roster,
                [b"", b"site\n\xff", b'site\n"open', b"a;site\n1;X"],
            ),
            supplier_workbooks=self._uploads(
                "xlsx",
                self._workbook,
                [b"<html>", make_supplier_workbook((1, "Cut"))[:300]],
            ),
            order_changes=self._changes(self._order),
            lot_changes=self._changes(self._lot),
        )

    def _sometimes(
        self, probability: float, edge_cases: list, default: object
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 15)
        self.random.shuffle(rows)
        return rows

    def _id(self, max_id: int) -> int | None:
        return self._sometimes(0.35, [7] * 9 + [None], self.random.randint(1, max_id))

    def _site(self) -> str | None:
        return self._sometimes(
            0.15, EDGE_CASE_SITES, self.random.choice(KNOWN_SITES + ["Nordwerk"] * 3)
        )

    def _date_text(self, timestamp: datetime, malformed: bool) -> str | None:
        text = timestamp.strftime(
            self.random.choice(["%Y-%m-%d", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S"])
        )
        return self._sometimes(
            0.15,
            [None, None, "", *EDGE_CASE_DATES, *(INVALID_DATES if malformed else [])],
            text,
        )

    def _start(self) -> datetime:
        return datetime(2023, 10, 1) + timedelta(
            days=self.random.randrange(0, 830, 5), hours=self.random.randrange(24)
        )

    def _order(self, malformed: bool = False) -> tuple:
        created_at = self._start()
        lead_time = timedelta(
            days=self._sometimes(
                0.3, [-2, 0, 0, 30, 60, 90, 120], self.random.randint(1, 200)
            )
        )
        completed_at = self._sometimes(
            0.25, [None], self._date_text(created_at + lead_time, malformed=True)
        )
        cost = self._sometimes(
            0.15, EDGE_CASE_COSTS, round(self.random.lognormvariate(7, 1), 2)
        )
        return self._site(), self._date_text(created_at, malformed), completed_at, cost

    def _lot(self, malformed: bool = False) -> tuple:
        progress = self._sometimes(
            0.4,
            [None, -1, 0, 1, 49, 50, 99, 100, 100, 101],
            self.random.randint(0, 100),
        )
        defects = self._sometimes(0.1, [None, -1, 60], self.random.randint(0, 3))
        return (
            self._site(),
            self._date_text(self._start(), malformed),
            progress,
            defects,
        )

    def _changes(self, row_factory) -> list[tuple]:
        changes = []
        for change_id in self.random.sample(range(5000), 900):
            changed_at = datetime(2026, 1, 1) + timedelta(
                hours=self.random.randrange(-48, 2300, 6)
            )
            changed_at += timedelta(microseconds=self._sometimes(0.2, [-1, 1], 0))
            delay = self._sometimes(
                0.4, [-0.5, 3600, 3600.000001, 86400, 86401, 3e6, 6e6], 5
            )
            op = self.random.choice("IIIUUUUUDDXd")
            row = (
                (None,) * 4
                if op == "D" and change_id % 5
                else row_factory(malformed=True)
            )
            changes.append(
                (
                    change_id,
                    self._id(250),
                    op,
                    changed_at,
                    changed_at + timedelta(seconds=delay),
                    *row,
                )
            )
        return self._with_copies(changes)

    def _suppliers(self) -> list[tuple]:
        chain_ids = self.random.sample(range(100, 200), 45)
        linked_rows = [
            (n, f"Firm {i + offset}")
            for i, n in enumerate(chain_ids)
            for offset in (0, 1)
        ]
        same_name_rows = [
            (n, self.random.choice(["Müller  AG", " MÜLLER AG", "Mu\u0308ller AG "]))
            for n in range(300, 345)
        ]
        unlinked_rows = [
            (1, None),
            (2, None),
            (3, ""),
            (4, " "),
            (5, "Alone"),
            (None, "Alone"),
            (None, "Firm 3"),
        ]
        return linked_rows + same_name_rows + unlinked_rows

    def _roster(self) -> bytes:
        columns = self.random.sample(
            ["emp_id", "name", "hours"], self.random.randint(1, 3)
        ) + ["site"]
        self.random.shuffle(columns)
        values = {
            "emp_id": [
                *map(str, range(1, 80, 3)),
                "",
                "x7",
                "1.0",
                " 4",
                "9" * 19,
                "NA",
            ],
            "name": ["Ann", '"Lee, ""Jo"""', '"two\r\nlines"', " Kim ", '"NULL"', ""],
            "hours": ["35", "38.5", "1e1", "nan"],
            "site": [
                "Nordwerk",
                "Nordwerk",
                "Südhafen",
                '"Dock ""2"", Ost"',
                " X",
                "N/A",
                "",
            ],
        }
        records = [
            [self.random.choice(values[name]) for name in columns]
            for _ in range(self.random.randint(0, 25))
        ]
        lines = [
            ",".join(self._sometimes(0.15, [record[:1], []], record))
            for record in records
        ]
        text = self.random.choice(["\n", "\r\n"]).join([",".join(columns), *lines])
        return text.encode(self.random.choice(["utf-8", "utf-8-sig"]))

    def _workbook(self) -> bytes:
        ids = self.random.choices(
            [1, 3, 5, 150, 301, 900, 901], k=self.random.randint(0, 6)
        )
        return make_supplier_workbook(
            *[(n, self.random.choice(["Alone", "Renamed", " New ", ""])) for n in ids]
        )

    def _uploads(
        self, extension: str, content_factory, corrupt_files: list[bytes]
    ) -> list[tuple]:
        contents = [content_factory() for _ in range(14)] + corrupt_files
        return [
            (
                f"in/geprüft [{n}].{extension}",
                datetime(2026, self.random.randint(1, 3), 1),
                data,
            )
            for n, data in enumerate(contents)
        ]
