"""Helpers for measuring shuffle volume and generating synthetic names for shuffle tests."""

import random
import string
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def generate_names(n: int) -> list[str]:
    """Generate n random three-word names with 27 trigrams each."""
    rng = random.Random(n)
    return [
        " ".join("".join(rng.choices(string.ascii_uppercase, k=8)) for _ in range(3))
        for _ in range(n)
    ]


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the total number of shuffle records written across its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in filter(tracker.getStageInfo, stages)
    )
