"""A cloned session inherits every config that can be modified at runtime."""

import pytest
from pyspark.errors import AnalysisException

from sitegauge.session import SHUFFLE_PARTITIONS_KEY, clone_session


def test_clone_session_skips_static_config_set_after_startup(spark):
    parent = spark.newSession()
    # Mimic how SparkSession.builder applies its options to an existing session.
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "3g"
    )
    parent.conf.set("storage.region", "north")

    session = clone_session(parent, {SHUFFLE_PARTITIONS_KEY: "3"})
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
    assert session.conf.get("storage.region") == "north"
    assert session.conf.get("spark.driver.memory") == spark.sparkContext.getConf().get(
        "spark.driver.memory"
    )


def test_clone_session_rejects_static_config_override(spark):
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        clone_session(spark, {"spark.driver.memory": "3g"})
