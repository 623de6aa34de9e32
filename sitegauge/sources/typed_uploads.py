"""Load uploaded files with schema inference, keeping every column, including unexpected ones."""

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.session import run_concurrently
from sitegauge.sinks.files import write_parquet
from sitegauge.sources.staff_csv import (
    decode_rosters,
    nullify_missing,
    infer_narrowest_type,
)
from sitegauge.sources.tables import create_empty_df, read_table
from sitegauge.sources.uploads import cell, explode_records, report_rejected
from sitegauge.sources.workbooks import (
    cell_to_string,
    cell_to_timestamp,
    decode_workbooks,
)
from sitegauge.storage import checkpoint, new_scratch_path

# Excel's column limit. More distinct header names than this imply that the files have no header row, which is an error.
MAX_COLUMNS = 16_384

SPARK_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}

_ROW_KEYS = ("path", "row_no", "header")
_COLUMNS_SCHEMA = "column_name string, column_type string, stored_as string"


def load_rosters(files: DataFrame, folder: str) -> None:
    """Load all columns of the valid CSV ``files`` into ``folder``; see :func:`_write_typed_tables`."""
    decoded_df = checkpoint(decode_rosters(files))
    cells = F.transform(
        "cells",
        lambda text: F.struct(
            nullify_missing(text).alias("text"), F.lit(False).alias("is_date")
        ),
    )
    _write_typed_tables(
        decoded_df,
        explode_records(decoded_df).withColumns(
            {"cells": cells, "row_no": F.col("record_no")}
        ),
        folder,
    )


def load_workbooks(files: DataFrame, folder: str) -> None:
    """Load all columns of each readable workbook's first sheet into ``folder``; see :func:`_write_typed_tables`."""
    decoded_df = checkpoint(decode_workbooks(files))
    cells = F.transform(
        "cells",
        lambda raw_cell: F.struct(
            nullify_missing(cell_to_string(raw_cell)).alias("text"),
            cell_to_timestamp(raw_cell).isNotNull().alias("is_date"),
        ),
    )
    _write_typed_tables(
        decoded_df,
        explode_records(decoded_df).withColumns(
            {"cells": cells, "row_no": F.col("record_no") + 1}
        ),
        folder,
    )


def _write_typed_tables(
    decoded_df: DataFrame, records_df: DataFrame, folder: str
) -> None:
    """Write ``rejected_files``, the wide table ``rows``, and ``columns``, which maps each header name to its type.

    A column is inferred as a timestamp if all its non-null values are date cells, and otherwise as the narrowest
    type that fits them.
    """
    report_rejected(decoded_df, f"{folder}/rejected_files")
    records_df = checkpoint(records_df.select(*_ROW_KEYS, "cells"))
    explode_header_sql = "explode(array_distinct(header)) AS name"
    cell_lookup_sql = "get(cells, int(array_position(header, name)) - 1) AS own"
    cells_df = records_df.selectExpr("*", explode_header_sql).selectExpr(
        "name", cell_lookup_sql
    )
    cells_df = cells_df.unionByName(
        decoded_df.selectExpr(explode_header_sql), allowMissingColumns=True
    ).filter("name <> ''")
    all_dates = F.expr("every(if(own.text IS NULL, NULL, own.is_date))")
    col_types = cells_df.groupBy("name").agg(
        F.when(all_dates, "timestamp").otherwise(
            infer_narrowest_type(F.col("own.text"))
        )
    )
    col_types = dict(sorted(col_types.limit(MAX_COLUMNS + 1).collect()))
    if len(col_types) > MAX_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_COLUMNS} different header names"
        )

    col_metadata = list(
        zip(col_types, col_types.values(), _disambiguate_names(col_types))
    )
    typed_cols = [
        cell(name)["text"].cast(SPARK_TYPES[col_type]).alias(stored_as)
        for name, col_type, stored_as in col_metadata
    ]
    write_parquet(records_df.select(*_ROW_KEYS, *typed_cols), f"{folder}/rows")
    write_parquet(
        decoded_df.sparkSession.createDataFrame(col_metadata, _COLUMNS_SCHEMA).coalesce(
            1
        ),
        f"{folder}/columns",
    )


def _disambiguate_names(names: Iterable[str]) -> Iterator[str]:
    """Append underscores to column names that collide, comparing case-insensitively as Spark does."""
    used_names = set(_ROW_KEYS)
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        yield name


def read_stored_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot a loaded table to one row per source file cell, with the value in its ``<type>_value`` column."""
    col_metadata = (
        spark.read.schema(_COLUMNS_SCHEMA).parquet(f"{folder}/columns").collect()
    )
    values_ddl = ", ".join(
        f"{type_name}_value {spark_type}"
        for type_name, spark_type in SPARK_TYPES.items()
    )
    if not col_metadata:
        return create_empty_df(
            spark,
            f"path string, row_no bigint, column_name string, column_type string, {values_ddl}",
        )
    cell_structs = []
    for name, col_type, stored_as in col_metadata:
        value = F.col(f"`{stored_as.replace('`', '``')}`")
        value_cols = [
            (value if type_name == col_type else F.lit(None).cast(spark_type)).alias(
                f"{type_name}_value"
            )
            for type_name, spark_type in SPARK_TYPES.items()
        ]
        cell_structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(col_type).alias("column_type"),
                *value_cols,
            )
        )
    cells_df = spark.read.parquet(f"{folder}/rows").select(
        *_ROW_KEYS, F.inline(F.array(*cell_structs))
    )
    return cells_df.filter("array_contains(header, column_name)").drop("header")


def typed_side_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all columns of the staff files and supplier workbooks with inferred types, and return one row per cell."""
    output_dir = new_scratch_path(spark, "side-files")
    run_concurrently(
        spark,
        partial(
            load_rosters,
            read_table(spark, data_dir, "staff_files"),
            f"{output_dir}/staff",
        ),
        partial(
            load_workbooks,
            read_table(spark, data_dir, "supplier_workbooks"),
            f"{output_dir}/suppliers",
        ),
    )
    staff_df, suppliers_df = [
        read_stored_cells(spark, f"{output_dir}/{source}").select(
            F.lit(source).alias("folder"), "*"
        )
        for source in ("staff", "suppliers")
    ]
    return staff_df.union(suppliers_df)
