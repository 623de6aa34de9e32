"""Read Excel workbooks as tables, using the first sheet of each with row 1 as the header."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitegauge.session import run_concurrently
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sinks.workbooks import SERIAL_EPOCH, MAX_SHEET_ROWS
from sitegauge.sources.tables import read_table
from sitegauge.sources.uploads import (
    cell,
    decode_uploads,
    read_uploads,
    explode_records,
    report_rejected,
)
from sitegauge.storage import checkpoint, new_scratch_path

SUPPLIER_SHEET_SCHEMA = "supplier_id bigint, name string, listed_on date"

# Excel's escape sequence for characters that are invalid in XML. Surrogate code points are left escaped.
_ESCAPED_CHARACTER = re.compile("_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Format code tokens that do not indicate the value's type: quoted or escaped text, padding and [conditions].
_FORMAT_DECORATION = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')

# A cell's text, whether it is stored as a number, and whether that number is formatted as a date.
Cell = tuple[str, bool, bool] | None


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _extract_text(string: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    runs = [string, *(run for run in string if run.tag.endswith("}r"))]
    text = "".join(
        child.text or "" for run in runs for child in run if child.tag.endswith("}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address such as ``AB12``, or 0 if the address is empty."""
    number = 0
    for letter in address.rstrip("0123456789")[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    is_date = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_DECORATION.sub("", custom_format.get("formatCode", ""))
        is_date[custom_format.get("numFmtId")] = not set(code.lower()).isdisjoint(
            "ymdhs"
        )
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    }


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str], date_styles: set[str]
) -> list[Cell]:
    """Parse a row's cells in column order, up to the last non-empty cell."""
    namespace = row.tag.removesuffix("row")
    cells, position = {}, 0
    for element in row.findall(f"{namespace}c"):
        position = _parse_column_number(element.get("r", "")) or position + 1
        cell_type = element.get("t", "n")
        text = element.findtext(f"{namespace}v")
        if cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "inlineStr":
            text = "".join(map(_extract_text, element.findall(f"{namespace}is")))
        elif cell_type == "b" and text:
            text = "FALSE" if text == "0" else "TRUE"
        if text:
            cells[position] = (
                text,
                cell_type == "n",
                cell_type == "n" and element.get("s", "0") in date_styles,
            )
    return [cells.get(position) for position in range(1, max(cells, default=0) + 1)]


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, list[Cell]]]:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_path = [
        parts[value] for key, value in first_sheet.items() if key.endswith("}id")
    ][0]
    shared_strings = []
    if parts.get("sharedStrings") in archive.namelist():
        shared_strings = [
            _extract_text(item)
            for item in ElementTree.fromstring(archive.read(parts["sharedStrings"]))
        ]
    date_styles = set()
    if parts.get("styles") in archive.namelist():
        date_styles = _find_date_styles(
            ElementTree.fromstring(archive.read(parts["styles"]))
        )
    row_number = 0
    for _, element in ElementTree.iterparse(archive.open(sheet_path)):
        if element.tag.endswith("}row"):
            row_number = int(element.get("r", row_number + 1))
            if not 1 <= row_number <= MAX_SHEET_ROWS:
                raise ValueError(f"No sheet has a row {row_number}")
            yield row_number, _parse_row_cells(element, shared_strings, date_styles)
            element.clear()


def split_workbook(
    content: bytes,
) -> tuple[str | None, list[str | None], list[list[Cell]]]:
    """Return a workbook's error status (``unreadable`` or None), header, and rows from 2 to the last non-empty one."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = {
                row_number: cells
                for row_number, cells in _iter_first_sheet_rows(archive)
                if cells
            }
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise almost any exception, from the archive, its codecs or the XML parser.
        return "unreadable", [], []
    header = [header_cell and header_cell[0] for header_cell in rows.get(1, [])]
    return (
        None,
        header,
        [rows.get(row_number, []) for row_number in range(2, max(rows, default=0) + 1)],
    )


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode workbooks into chunks of sheet rows; see :func:`~sitegauge.sources.uploads.decode_uploads`."""
    return decode_uploads(
        files,
        split_workbook,
        "struct<text: string, is_number: boolean, is_date: boolean>",
    )


def _cast_cell(content: Column, data_type: str) -> Column:
    """Cast a cell to the Spark type ``data_type``, returning null if its value is incompatible."""
    text = content["text"]
    number = F.when(content["is_number"], text)
    if data_type == "string":
        return text
    if data_type == "boolean":
        return text.try_cast(data_type)
    if data_type in ("bigint", "int"):
        decimal_value = F.when(
            content["is_number"] | text.rlike(r"\A\d+\z"), text
        ).try_cast("decimal(38,18)")
        return F.when(decimal_value % 1 == 0, decimal_value).try_cast(data_type)
    if data_type not in ("date", "timestamp_ntz"):
        return number.try_cast(data_type)
    serial = number.try_cast("double")
    # The bounds are the Excel serial dates of 0001-01-01 and 10000-01-01.
    days = F.when(
        (serial >= -693_593) & (serial < 2_958_466), F.floor(serial).cast("int")
    )
    date = F.date_add(F.lit(SERIAL_EPOCH.date().isoformat()).cast("date"), days)
    if data_type == "date":
        return date
    return date.cast(data_type) + F.expr("INTERVAL '86400' SECOND") * (serial - days)


def cell_to_timestamp(content: Column) -> Column:
    """Convert a date-formatted numeric cell to a timestamp rounded to the nearest second; otherwise return null."""
    timestamp = F.when(
        content["is_date"], _cast_cell(content, "timestamp_ntz")
    ) + F.expr("INTERVAL '0.5' SECOND")
    return F.substring(timestamp.cast("string"), 1, 19).try_cast("timestamp_ntz")


def cell_to_string(content: Column) -> Column:
    """Format a cell as text: dates as ``yyyy-MM-dd HH:mm:ss``, integers as plain digits, other values as stored."""
    number = F.when(content["is_number"], content["text"])
    integer_value = F.when(
        number.try_cast("double") % 1 == 0, number.try_cast("decimal(38, 0)")
    )
    return F.coalesce(
        cell_to_timestamp(content).cast("string"),
        integer_value.cast("string"),
        content["text"],
    )


def parse_sheet_rows(decoded: DataFrame, schema: StructType | str) -> DataFrame:
    """Return the decoded rows cast to ``schema``, with ``path``, ``modified_at`` and the sheet's ``row_no``."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    typed_cols = [
        _cast_cell(F.col(f"_cell_{field.name}"), field.dataType.simpleString()).alias(
            field.name
        )
        for field in fields
    ]
    records = explode_records(decoded).withColumns(
        {f"_cell_{field.name}": cell(field.name) for field in fields}
    )
    return records.select(
        "path", "modified_at", F.expr("record_no + 1 AS row_no"), *typed_cols
    )


def read_workbooks(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read the rows of all readable workbooks at ``location``; see :func:`parse_sheet_rows`."""
    return parse_sheet_rows(decode_workbooks(read_uploads(spark, location)), schema)


def ingest_supplier_workbooks(files: DataFrame, folder: str) -> DataFrame:
    """Write the typed supplier rows and the list of unreadable files under ``folder``, and return the rows."""
    decoded = checkpoint(decode_workbooks(files))
    suppliers, _ = run_concurrently(
        files.sparkSession,
        lambda: write_and_read_back(
            parse_sheet_rows(decoded, SUPPLIER_SHEET_SCHEMA).drop("modified_at"),
            f"{folder}/suppliers",
        ),
        lambda: report_rejected(decoded, f"{folder}/rejected_files"),
    )
    return suppliers


def supplier_workbook_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded supplier workbooks into one typed table, skipping and reporting unreadable ones."""
    files = read_table(spark, data_dir, "supplier_workbooks")
    return ingest_supplier_workbooks(files, new_scratch_path(spark, "suppliers"))
