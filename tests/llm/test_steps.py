"""Tests for Arrow batch sizing and native memory release after materializing a step."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

from sitegauge.llm.steps import (
    ARROW_BATCH_BYTES_KEY,
    set_default_arrow_batch_size,
    store,
    store_measured,
)
from tests.compare import assert_rows_equal


def get_resident_memory_mb(spark):
    status = Path(
        spark._jvm.java.io.File("/proc/self/status").getCanonicalPath()
    ).read_text()
    return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) / 1024


def test_limits_arrow_batch_size_without_truncating_text(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"bytes": [batch["text"].total_values_length]})
            for batch in batches
        )

    session = spark.newSession()
    set_default_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "binary(repeat(string(id % 10), 100000)) AS text"
    )
    batch_sizes = [
        row.bytes
        for row in texts_df.mapInArrow(get_batch_sizes, "bytes bigint").collect()
    ]
    assert sum(batch_sizes) == 20_000_000 and max(batch_sizes) < 5_000_000


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    set_default_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


@pytest.mark.parametrize("step", [store, store_measured])
def test_store_releases_freed_native_memory(spark, step):
    df = spark.range(3, numPartitions=1)
    step(df)
    # Each compressor uses 64 KiB off-heap. Leaving some open stops the allocator from trimming memory automatically.
    deflater_class = spark._jvm.java.util.zip.Deflater
    compressors = [deflater_class() for _ in range(8000)]
    for i, compressor in enumerate(compressors):
        if i % 50:
            compressor.end()

    rss_before_mb = get_resident_memory_mb(spark)
    step(df)
    assert rss_before_mb - get_resident_memory_mb(spark) > 250


def test_store_succeeds_when_jvm_lacks_trim_command(spark, monkeypatch):
    monkeypatch.setattr("sitegauge.session.TRIM_COMMAND", "unknownCommand")
    assert_rows_equal(store(spark.range(3)), [(0,), (1,), (2,)])
