"""Collect scan and shuffle metrics across all Spark jobs run by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Counts of shuffle rows written and of stages that read a table or cache."""

    shuffled_rows: int = 0
    scans: int = 0


def _get_stages_by_id(spark: SparkSession) -> dict:
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    java_stages = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): stage for stage in java_stages}


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a JobMetrics instance that is populated when the block exits."""
    metrics = JobMetrics()
    prior_stages = _get_stages_by_id(spark)
    yield metrics
    new_stages = [
        stage
        for stage_id, stage in _get_stages_by_id(spark).items()
        if stage_id not in prior_stages
    ]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in new_stages)
    metrics.scans = sum(stage.inputRecords() > 0 for stage in new_stages)
