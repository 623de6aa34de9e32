"""Column profiling keeps task sizes bounded regardless of the session configuration."""

from sitegauge.quality import profiles
from sitegauge.session import SHUFFLE_PARTITIONS_KEY
from sitegauge.sources.tables import SCHEMAS, table_path
from tests.compare import collect_stage_metrics

NUM_ROWS = 20_000


def test_profile_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiles, "VALUES_PER_TASK", 10_000, raising=False)
    monkeypatch.setattr(profiles, "PROFILE_TASK_SIZE", "64k", raising=False)
    for table_name in profiles.PROFILED_TABLES:
        columns = [
            f"{data_type}(id) AS {column}"
            for column, data_type in map(str.split, SCHEMAS[table_name].split(","))
        ]
        spark.range(NUM_ROWS, numPartitions=10).selectExpr(*columns).write.parquet(
            table_path(tmp_path, table_name)
        )
    session, profile_rows = spark.newSession(), []
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = session.conf.getAll

    stages = collect_stage_metrics(
        session,
        lambda: profile_rows.extend(
            profiles.column_profile_job(session, str(tmp_path)).collect()
        ),
    )
    for stage in stages:
        assert (
            max(stage.shuffleWriteRecords(), stage.shuffleReadRecords())
            <= 10_100 * stage.numTasks()
        )
    assert [
        (row.row_count, row.distinct_count, row.top_count) for row in profile_rows
    ] == [(NUM_ROWS, NUM_ROWS, 1)] * 18
    assert session.conf.getAll == original_conf
