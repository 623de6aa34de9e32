"""Excel exports. Spark partitions and sorts the rows; each task streams its partition into single-sheet workbooks."""

import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta
from itertools import chain, groupby
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.names import file_stem
from sitegauge.sinks.files import ROWS_PER_FILE, repartition_by_file, write_file_per_row

# XLSX format constants: the row limit per sheet and the epoch for serial dates.
MAX_SHEET_ROWS = 1_048_576
SERIAL_EPOCH = datetime(1899, 12, 30)

_SCHEMAS_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMAS_URL}/spreadsheetml/2006/main"'
_RELATIONSHIP_NS = f"{_SCHEMAS_URL}/officeDocument/2006/relationships"
_RELATIONSHIPS_OPEN_TAG = (
    f'<Relationships xmlns="{_SCHEMAS_URL}/package/2006/relationships">'
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PART = "xl/worksheets/sheet1.xml"

# Package parts common to every single-sheet workbook. Cell style 1 formats dates and style 2 formats timestamps.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'{_RELATIONSHIPS_OPEN_TAG}<Relationship Id="rId1" Type="{_RELATIONSHIP_NS}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIP_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'{_RELATIONSHIPS_OPEN_TAG}<Relationship Id="rId1" Type="{_RELATIONSHIP_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIP_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet {_MAIN_XMLNS}><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>'
        '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}

# Matches characters that XML would reject or normalize, and underscores that would start an escape sequence.
_NEEDS_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})")


def _column_letters(col_index: int) -> str:
    return (_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        65 + col_index % 26
    )


def _render_cell_xml(address: str, value: object) -> str:
    if value is None or isinstance(value, float) and not math.isfinite(value):
        return ""
    if isinstance(value, str):
        text = escape(_NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", value))
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
    if isinstance(value, datetime):
        return f'<c r="{address}" s="2"><v>{(value - SERIAL_EPOCH) / timedelta(days=1)}</v></c>'
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - SERIAL_EPOCH.date()).days}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def serialize_workbook(
    header: Sequence[str], rows: Iterable[Sequence[object]]
) -> bytes:
    """Serialize rows to a single-sheet workbook. The last byte is a newline, stored as the ZIP archive comment."""
    col_letters = [_column_letters(col_index) for col_index in range(len(header))]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.comment = b"\n"
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(name, xml)
        with io.TextIOWrapper(
            archive.open(_SHEET_PART, "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(f"<worksheet {_MAIN_XMLNS}><sheetData>")
            for row_no, row in enumerate(chain([header], rows), 1):
                if row_no > MAX_SHEET_ROWS:
                    raise ValueError(
                        f"A sheet holds at most {MAX_SHEET_ROWS} rows; split the export further"
                    )
                cells = "".join(
                    _render_cell_xml(f"{letter}{row_no}", value)
                    for letter, value in zip(col_letters, row)
                )
                sheet.write(f'<row r="{row_no}">{cells}</row>')
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()


def _build_workbooks(df: DataFrame) -> DataFrame:
    """Build one workbook per group of consecutive rows with the same value in the first column.

    The trailing newline is stripped because the text writer adds it back.
    """
    header = df.columns[1:]

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for name, group in groupby(rows, key=lambda row: row[0]):
            content = serialize_workbook(header, (row[1:] for row in group))
            yield pa.RecordBatch.from_pydict(
                {"name": [name], "content": [content[:-1]]}
            )

    return df.mapInArrow(serialize_partition, "name string, content binary")


def write_workbooks(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite the directory ``path`` with Excel workbooks. File name order preserves row order."""
    if df.isEmpty():
        header_only = F.lit(serialize_workbook(df.columns, [])[:-1])
        workbooks_df = df.sparkSession.range(1, numPartitions=1).select(
            header_only.alias("content")
        )
    else:
        # The lower 33 bits of monotonically_increasing_id() are the row index within the partition.
        workbook_index = F.expr(
            f"string((monotonically_increasing_id() & {2**33 - 1}) div {rows_per_file}) AS _workbook"
        )
        workbooks_df = _build_workbooks(df.select(workbook_index, "*")).drop("name")
    write_file_per_row(workbooks_df, path, "xlsx")


def write_workbook_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], path: str
) -> None:
    """Overwrite ``path`` with one workbook per value of ``key``, which must be a non-null string column."""
    partitioned_df = repartition_by_file(
        df.select(file_stem(F.col(key)).alias("_workbook"), "*"), "_workbook"
    )
    write_file_per_row(
        _build_workbooks(partitioned_df.sortWithinPartitions("_workbook", *order_by)),
        path,
        "xlsx",
    )
