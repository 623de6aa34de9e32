"""Tests for roster and workbook ingestion. All file contents, including the malformed ones, are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitegauge.changes.suppliers import SupplierMaster, supplier_master_job
from sitegauge.quality.reconciliation import (
    audit_uploaded_files,
    side_file_audit_job,
    staff_roster_reconcile_job,
)
from sitegauge.sinks.workbooks import serialize_workbook
from sitegauge.sources.staff_csv import (
    infer_roster_schema,
    ingest_rosters,
    split_roster,
    staff_csv_ingest_job,
    staff_csv_schema_job,
)
from sitegauge.sources.typed_uploads import (
    load_rosters,
    load_workbooks,
    read_stored_cells,
    typed_side_files_job,
)
from sitegauge.sources.uploads import RECORDS_PER_CHUNK, read_uploads
from sitegauge.sources.workbooks import (
    ingest_supplier_workbooks,
    split_workbook,
    supplier_workbook_ingest_job,
)
from sitegauge.streaming.staff import staff_headcount_job
from tests import brute_force
from tests.compare import assert_rows_equal, get_selected_params, submit_concurrently
from tests.made_up import (
    SUPPLIER_HEADER,
    make_df,
    make_number_cell,
    make_supplier_workbook,
    make_text_cell,
    make_uploads_df,
    make_workbook,
)


def expected_audit(data_dir):
    for file in brute_force.read_table_rows(data_dir, "staff_files"):
        status, _, records = brute_force.parse_roster_file(file["content"])
        yield "staff", file["path"], len(file["content"]), status, len(records)
    for file in brute_force.read_table_rows(data_dir, "supplier_workbooks"):
        rows = brute_force.parse_workbook_file(file["content"])
        status = "unreadable" if rows is None else "ok" if rows else "empty"
        yield "suppliers", file["path"], len(file["content"]), status, len(rows or [])


def expected_schema(data_dir):
    file_counts = Counter()
    fields_by_column = defaultdict(list)
    for file in brute_force.read_table_rows(data_dir, "staff_files"):
        _, header, records = brute_force.parse_roster_file(file["content"])
        file_counts.update(header)
        for name in header:
            fields_by_column[name] += [record.get(name) for record in records]
    for name in file_counts:
        values = [
            field
            for field in fields_by_column[name]
            if field not in brute_force.NULL_TOKENS
        ]
        data_type = (
            "double"
            if all(set(value) <= set("0123456789+-.eE") for value in values)
            else "string"
        )
        data_type = (
            "bigint"
            if values and None not in map(brute_force.as_integer, values)
            else data_type
        )
        yield name, data_type, file_counts[name], len(values), len(
            fields_by_column[name]
        ) - len(values)


def get_min_value_per_id(rows, id_column, value_column):
    values_by_id = defaultdict(set)
    for row in rows:
        values_by_id[row[id_column]].add(row[value_column])
    return {
        row_id: min(values - {None}, default=None)
        for row_id, values in values_by_id.items()
        if row_id is not None
    }


def expected_disagreements(data_dir):
    central_sites = get_min_value_per_id(
        brute_force.read_table_rows(data_dir, "staff"), "emp_id", "site"
    )
    uploaded_sites = {
        emp_id: site
        for _, _, emp_id, _, site in brute_force.roster_records(data_dir)
        if emp_id is not None
    }
    for emp_id in central_sites | uploaded_sites:
        finding = (
            "only_central"
            if emp_id not in uploaded_sites
            else "only_uploaded" if emp_id not in central_sites else "moved"
        )
        if finding != "moved" or central_sites[emp_id] != uploaded_sites[emp_id]:
            yield emp_id, finding, central_sites.get(emp_id), uploaded_sites.get(emp_id)


def expected_headcounts(data_dir):
    records = brute_force.roster_records(data_dir)
    null_id_counts = Counter(
        site for _, _, emp_id, _, site in records if emp_id is None
    )
    distinct_id_counts = Counter(
        {
            emp_id: site for _, _, emp_id, _, site in records if emp_id is not None
        }.values()
    )
    return [
        (site, n, null_id_counts[site])
        for site, n in (distinct_id_counts + null_id_counts).items()
        if site is not None
    ]


def expected_master(data_dir):
    existing_names = get_min_value_per_id(
        brute_force.read_table_rows(data_dir, "supplier_list"), "supplier_id", "name"
    )
    rows = brute_force.supplier_rows(data_dir)
    uploaded_suppliers = {
        supplier_id: (name, path)
        for path, _, supplier_id, name, _ in rows
        if supplier_id is not None and name
    }
    for supplier_id in existing_names | uploaded_suppliers:
        name, path = uploaded_suppliers.get(supplier_id) or (
            existing_names[supplier_id],
            None,
        )
        yield supplier_id, name, (
            "inserted"
            if supplier_id not in existing_names
            else "unchanged" if name == existing_names[supplier_id] else "updated"
        ), path


EXPECTATIONS = {
    staff_headcount_job: expected_headcounts,
    staff_csv_ingest_job: brute_force.roster_records,
    staff_csv_schema_job: expected_schema,
    staff_roster_reconcile_job: expected_disagreements,
    supplier_workbook_ingest_job: brute_force.supplier_rows,
    supplier_master_job: expected_master,
    side_file_audit_job: expected_audit,
}


@pytest.fixture(scope="module")
def upload_results(request, setting):
    yield from submit_concurrently(
        lambda job: job(*setting).toArrow(), get_selected_params(request, "job")
    )


@pytest.mark.parametrize("job", EXPECTATIONS, ids=lambda job: job.__name__)
def test_job_matches_brute_force(setting, upload_results, job):
    _, data_dir = setting
    expected = list(EXPECTATIONS[job](data_dir))
    assert expected
    assert_rows_equal(upload_results[job].result(), expected)


@pytest.mark.parametrize(
    ("content", "problem", "records"),
    [
        (b"", "no_site", []),
        (b"Site\nA", "no_site", []),
        (b'id;site\n"open', "no_site", []),
        (b"site\n\xe4", "unreadable", []),
        (b'site\n"open\n', "malformed", []),
        (b'site\n"closed""', "malformed", []),
        (b"site\nA,", "malformed", []),
        (b'\xef\xbb\xbf\r\n"site"\r\n', None, []),
        (
            b'site,id\n\n""\n \n"a"b,5" pipe\n"\r\n"',
            None,
            [[""], [" "], ["ab", '5" pipe'], ["\r\n"]],
        ),
        (b"id,name,site\r\n1,Ann\rLee,A\r", None, [["1", "Ann\rLee", "A\r"]]),
        (b"site\n" + b"x" * 200_000, None, [["x" * 200_000]]),
    ],
    ids=lambda value: repr(value)[:30],
)
def test_roster_is_fully_parsed_or_rejected(content, problem, records):
    assert split_roster(content)[::2] == (problem, records)


def test_ingests_directory_with_multi_chunk_roster(spark, tmp_path, caplog):
    num_records = 2 * RECORDS_PER_CHUNK + 1
    upload_dir = tmp_path / "in" / "2026 [neu]"
    upload_dir.mkdir(parents=True)
    (upload_dir / "large.csv").write_text(
        "site,emp_id,site\n" + "".join(f"A,{n},B\n" for n in range(1, num_records + 1))
    )
    (upload_dir / "broken.csv").write_text("name\nAnn\n")
    uploads_df = read_uploads(spark, str(tmp_path / "in"))

    roster_df = ingest_rosters(uploads_df, str(tmp_path / "out"))
    assert_rows_equal(
        roster_df.drop("path"), [(n, n, None, "A") for n in range(1, num_records + 1)]
    )
    (rejected_row,) = spark.read.parquet(
        str(tmp_path / "out" / "rejected_files")
    ).collect()
    assert rejected_row.path.endswith("broken.csv") and rejected_row.status == "no_site"
    assert "Skipped 1 unusable" in caplog.text
    assert_rows_equal(
        infer_roster_schema(uploads_df),
        [
            ("site", "string", 1, num_records, 0),
            ("emp_id", "bigint", 1, num_records, 0),
        ],
    )
    assert_rows_equal(
        audit_uploaded_files(uploads_df, uploads_df.limit(0)).select(
            "status", "row_count"
        ),
        [("ok", num_records), ("no_site", 0)],
    )


def test_single_value_in_any_file_widens_column_type(spark):
    uploads_df = make_uploads_df(
        spark,
        one=b"site,whole,huge,decimal,word\nA,+1,1,-.5,1\nA,-2,2,3.,2",
        two=b"site,huge,decimal,word,unfilled\nB,9223372036854775808,1E+3,inf,NA",
        three=b"site,unfilled",
    )
    assert_rows_equal(
        infer_roster_schema(uploads_df).filter("column_name <> 'site'"),
        [
            ("whole", "bigint", 1, 2, 0),
            ("huge", "double", 2, 3, 0),
            ("decimal", "double", 2, 3, 0),
            ("word", "string", 2, 3, 0),
            ("unfilled", "double", 2, 0, 1),
        ],
    )


def test_workbook_ingest_handles_all_cell_types(spark, tmp_path):
    shared_strings = "<si><r><t>Rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows = [
        make_number_cell("A2", "1.2E3")
        + '<c r="B2" t="s"><v>0</v></c>'
        + make_number_cell("C2", 45351.75),
        make_text_cell("A3", "007")
        + '<c r="B3" t="s"><v>1</v></c>'
        + make_text_cell("C3", "45351"),
        "",
        make_number_cell("A5", 1.5)
        + make_number_cell("B5", 42)
        + make_number_cell("C5", "1E99"),
        make_text_cell("A6", "-3") + '<c t="str"><f>A1</f><v>formula</v></c>',
        make_text_cell("A7", "9" * 19) + make_text_cell("B7", " a_x000D_&amp;b "),
        make_number_cell("A8", 2**63 - 1),
        make_text_cell("AB9", "only a remark"),
        '<c r="A10" s="1"/>' + make_text_cell("B10", ""),
    ]
    sheet_xml = SUPPLIER_HEADER + "".join(
        f'<row r="{n}">{cells}</row>' for n, cells in enumerate(rows, 2)
    )
    uploads_df = make_uploads_df(
        spark,
        good=make_workbook(sheet_xml, shared_strings),
        unclosed=make_workbook(sheet_xml + "<row>"),
        foreign=b"a,b",
    )
    assert_rows_equal(
        ingest_supplier_workbooks(uploads_df, str(tmp_path)).drop("path"),
        [
            (2, 1200, "Rich text", date(2024, 2, 29)),
            (3, 7, None, None),
            (4, None, None, None),
            (5, None, "42", None),
            (6, None, "formula", None),
            (7, None, " a\r&b ", None),
            (8, 2**63 - 1, None, None),
            (9, None, None, None),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_files"))
    assert_rows_equal(
        rejected_df, [("unclosed", "unreadable"), ("foreign", "unreadable")]
    )


@settings(derandomize=True, deadline=None)
@given(
    st.lists(
        st.text(min_size=1) | st.text("_x0041D\r", min_size=1), min_size=1, max_size=30
    )
)
def test_workbook_round_trip_preserves_arbitrary_text(texts):
    assert split_workbook(serialize_workbook(texts, [texts])) == (
        None,
        texts,
        [[(text, False, False) for text in texts]],
    )


@settings(derandomize=True, deadline=None, max_examples=500)
@given(st.integers(0, 2_000), st.integers(1, 255))
def test_parsing_corrupt_workbook_does_not_raise(offset, xor_mask):
    content = bytearray(make_supplier_workbook((1, "One")))
    content[offset % len(content)] ^= xor_mask
    assert split_workbook(bytes(content))[0] in (None, "unreadable")


def test_workbook_merge_is_order_independent_and_idempotent(spark, tmp_path):
    older_file = (
        "z.xlsx",
        datetime(2026, 1, 1),
        make_supplier_workbook((1, "Old"), (2, "Added")),
    )
    newer_file = ("a.xlsx", datetime(2026, 2, 1), make_supplier_workbook((1, "New")))
    master = SupplierMaster(spark, str(tmp_path))
    master.load(make_df(spark, [(1, "Listed"), (3, None)], "supplier_list"))
    for batch_id, files in enumerate(
        [[newer_file], [older_file], [older_file, newer_file]], 1
    ):
        master.merge(make_df(spark, files, "supplier_workbooks"), batch_id)
    expected = [
        (1, "New", "updated", "a.xlsx"),
        (2, "Added", "inserted", "z.xlsx"),
        (3, None, "unchanged", None),
    ]
    assert_rows_equal(master.current(), expected)


def test_upload_audit_includes_empty_and_hidden_files(spark, tmp_path):
    for name, text in {
        "a.csv": "site\nA\n",
        "zero.csv": "",
        "_b.csv": "site\nB\n",
    }.items():
        (tmp_path / name).write_text(text)
    uploads_df = read_uploads(spark, str(tmp_path))
    audit_df = audit_uploaded_files(uploads_df, uploads_df.limit(0)).selectExpr(
        "substring_index(path, '/', -1)", "status"
    )
    assert_rows_equal(
        audit_df, [("a.csv", "ok"), ("zero.csv", "no_site"), ("_b.csv", "hidden")]
    )


def test_unknown_roster_columns_are_loaded_with_inferred_types(spark, tmp_path):
    load_rosters(
        make_uploads_df(
            spark, one=b"site,Site,path,a.`b,,site\nA,1,2,NA,x,y", two=b"site,path\n,.5"
        ),
        str(tmp_path),
    )
    assert_rows_equal(
        read_stored_cells(spark, str(tmp_path)).drop("row_no", "timestamp_value"),
        [
            ("one", "site", "string", None, None, "A"),
            ("one", "Site", "bigint", 1, None, None),
            ("one", "path", "double", None, 2.0, None),
            ("one", "a.`b", "double", None, None, None),
            ("two", "site", "string", None, None, None),
            ("two", "path", "double", None, 0.5, None),
        ],
    )


def test_workbook_column_is_inferred_as_timestamp_only_if_all_values_are_dates(
    spark, tmp_path
):
    timestamp = datetime(2025, 3, 30, 2, 30, 7)
    workbook = serialize_workbook(
        ["dates", "mixed"], [[timestamp, date(2024, 2, 29)], ["N/A", 1200.0]]
    )
    load_workbooks(make_uploads_df(spark, book=workbook, broken=b"x"), str(tmp_path))
    loaded_df = spark.read.parquet(str(tmp_path / "rows")).select(
        "row_no", "dates", "mixed"
    )
    assert_rows_equal(
        loaded_df, [(2, timestamp, "2024-02-29 00:00:00"), (3, None, "1200")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected_files")), [("broken", "unreadable")]
    )


def test_typed_load_of_sample_includes_all_columns_and_records(spark, sample_dir):
    cells_df = typed_side_files_job(spark, sample_dir)
    expected = [
        (name, data_type, value_count + null_count)
        for name, data_type, _, value_count, null_count in expected_schema(sample_dir)
    ]
    assert_rows_equal(
        cells_df.filter("folder = 'staff'")
        .groupBy("column_name", "column_type")
        .count(),
        expected,
    )
    name_cells_df = cells_df.filter(
        "folder = 'suppliers' AND column_name = 'name'"
    ).select("path", "row_no")
    assert_rows_equal(
        name_cells_df, [row[:2] for row in brute_force.supplier_rows(sample_dir)]
    )
    assert {"hours", "grade", "remark"} <= {
        row.column_name for row in cells_df.select("column_name").distinct().collect()
    }
