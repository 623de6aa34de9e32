"""Slow, independent reference parsers for uploaded files, used to check jobs that SQL cannot express."""

import html
import io
import re
import zipfile
from datetime import date, timedelta

import pyarrow.parquet as pq

from sitegauge.sources.tables import table_path

NULL_TOKENS = {None, "", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def as_integer(text: str | None) -> int | None:
    is_integer = text is not None and re.fullmatch("[+-]?[0-9]+", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def split_csv(text: str) -> tuple[list[list[str]], bool]:
    """Parse ``text`` character by character; return its non-empty records and whether a quote is unterminated."""
    records = []
    fields = []
    field = None
    in_quotes = False
    prev_char = ""
    for char in re.findall(r"\r\n|.", text, re.DOTALL) + ["\n"]:
        if char == '"' and (in_quotes or field is None or prev_char == '"'):
            field = (field or "") + ('"' if not in_quotes and prev_char == '"' else "")
            in_quotes = not in_quotes
        elif in_quotes or char not in (",", "\n", "\r\n"):
            field = (field or "") + char
        elif char == "," or fields or field is not None:
            fields, field = [*fields, field or ""], None
            if char != ",":
                records, fields = [*records, fields], []
        prev_char = char
    return records + [fields] * bool(fields), in_quotes


def parse_roster_file(content: bytes) -> tuple[str, list[str], list[dict]]:
    """Return a roster's parse status, header, and records keyed by column name."""
    try:
        rows, has_unterminated_quote = split_csv(
            content.decode().removeprefix("\ufeff")
        )
    except UnicodeDecodeError:
        return "unreadable", [], []
    if not rows or "site" not in rows[0]:
        return "no_site", [], []
    if has_unterminated_quote or max(map(len, rows)) > len(rows[0]):
        return "malformed", [], []
    return (
        "ok" if rows[1:] else "empty",
        rows[0],
        [dict(zip(rows[0], row)) for row in rows[1:]],
    )


def roster_records(data_dir: str) -> list[tuple]:
    """Return (path, record number, id, name, site) for each record of the valid rosters, oldest upload first."""
    records = []
    for file in sorted(
        read_table_rows(data_dir, "staff_files"),
        key=lambda file: (file["modified_at"], file["path"]),
    ):
        for record_no, record in enumerate(parse_roster_file(file["content"])[2], 1):
            name, site = [
                None if record.get(key) in NULL_TOKENS else record[key]
                for key in ("name", "site")
            ]
            records.append(
                (file["path"], record_no, as_integer(record.get("emp_id")), name, site)
            )
    return records


def parse_workbook_file(content: bytes) -> list[tuple] | None:
    """Parse a supplier workbook into (id, name, date) rows using regexes. Return None if it is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    sheet_rel_id = re.search('<sheet [^>]*r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{sheet_rel_id}"[^>]*(worksheets/.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cells = {}
    for column, row_no, attrs, xml in re.findall(
        r'<c r="([A-Z])(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    ):
        value = (
            extract_text(shared_strings[int(extract_text(xml))])
            if 't="s"' in attrs
            else extract_text(xml) if "t=" in attrs else float(extract_text(xml))
        )
        if value != "":
            cells[column, int(row_no)] = value
    column_by_header = {
        header: column for (column, row_no), header in cells.items() if row_no == 1
    }
    rows = []
    for row_no in range(2, max((row_no for _, row_no in cells), default=0) + 1):
        raw_id, name, date_serial = [
            cells.get((column_by_header.get(header), row_no))
            for header in ("supplier_id", "name", "listed_on")
        ]
        is_valid_id = (
            isinstance(raw_id, float) or isinstance(raw_id, str) and raw_id.isdigit()
        )
        listed_on = (
            date(1899, 12, 30) + timedelta(days=date_serial)
            if isinstance(date_serial, float)
            else None
        )
        rows.append((int(raw_id) if is_valid_id else None, name, listed_on))
    return rows


def supplier_rows(data_dir: str) -> list[tuple]:
    """Return (path, row number, id, name, date) for each row of the readable workbooks, oldest upload first."""
    files = sorted(
        read_table_rows(data_dir, "supplier_workbooks"),
        key=lambda file: (file["modified_at"], file["path"]),
    )
    return [
        (file["path"], row_no, *row)
        for file in files
        for row_no, row in enumerate(parse_workbook_file(file["content"]) or [], 2)
    ]
