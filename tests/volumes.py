"""Helpers for measuring shuffle volume, and synthetic sales data with many lines per product, customer and invoice."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tests.helpers import line

SALES_LINES = [
    line(
        str(i // 100),
        f"P{i % 7}",
        quantity=i,
        at=f"2010-0{i // 2000 + 1}-10 10:00",
        description="RED MUG" if i % 97 else None,
        customer_id=i // 500 or None,
        country="Brevania" if i % 89 else "Ostmark",
    )
    for i in range(6000)
]


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every Spark stage run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    store = sc._jsc.sc().statusStore()
    stages += [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def shuffles_of_all_lines(spark: SparkSession, count: int) -> Iterator[None]:
    """Assert that exactly `count` stages in the block write at least `len(SALES_LINES) / 4` shuffle records."""
    with recorded_stages(spark) as stages:
        yield
    shuffle_records = [stage.shuffleWriteRecords() for stage in stages]
    assert (
        any(shuffle_records)
        and sum(records >= len(SALES_LINES) / 4 for records in shuffle_records) == count
    )
