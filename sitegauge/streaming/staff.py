"""Maintain per-site headcounts incrementally as roster files arrive in a directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.session import run_concurrently
from sitegauge.sources.staff_csv import (
    RECORD_ORDER,
    decode_rosters,
    parse_roster_records,
)
from sitegauge.sources.tables import read_table
from sitegauge.sources.uploads import report_rejected
from sitegauge.storage import new_scratch_path
from sitegauge.streaming.job import StreamJob, replay


class StaffHeadcount(StreamJob):
    """Count employees by the site of their latest record. Each record without an id counts as one employee.

    The input is a file stream, such as the one from :func:`~sitegauge.sources.uploads.read_uploads`. Each
    micro-batch adds new and transferred employees to their sites and subtracts transfers from their previous sites.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        people_schema = "emp_id bigint, site string, modified_at timestamp_ntz, path string, record_no bigint"
        self.people = self.table("people", people_schema, ["emp_id"])
        self.headcounts = self.table(
            "headcounts",
            "site string, employee_count bigint, unidentified_count bigint",
        )

    def transform(self, files_df: DataFrame) -> DataFrame:
        return decode_rosters(files_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        records_df = parse_roster_records(batch_df)
        run_concurrently(
            self.spark,
            partial(self.people.upsert_latest, records_df, RECORD_ORDER, version),
            partial(
                report_rejected,
                batch_df,
                f"{self.folder}/rejected_files/batch_no={version}",
            ),
        )
        deltas_df = self.people.effect_of(version).selectExpr("site", "sign", "0")
        unidentified_df = records_df.filter("emp_id IS NULL").selectExpr(
            "site", "1", "1"
        )
        headcounts_df = (
            self.headcounts.read(before=version)
            .union(deltas_df)
            .union(unidentified_df)
            .filter("site IS NOT NULL")
            .groupBy("site")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("employee_count", "unidentified_count")
                ]
            )
        )
        self.headcounts.replace(headcounts_df.filter("employee_count > 0"), version)

    def result(self) -> DataFrame:
        return self.headcounts.read()


def staff_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploaded staff files as a stream and return the headcount per site."""
    job = StaffHeadcount(spark, new_scratch_path(spark, "staff-headcount"))
    return replay(
        job, read_table(spark, data_dir, "staff_files"), arrived_at="modified_at"
    )
