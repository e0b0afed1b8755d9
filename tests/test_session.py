"""Helpers for tables stored in many folders."""

import tempfile

from pyspark.sql import functions as F

from matchlake.session import LISTING_TASKS, read_folders


def test_many_folders_are_listed_by_few_tasks(spark):
    root = tempfile.mkdtemp(prefix="folders-")
    spark.range(60, numPartitions=1).withColumn("match_id", F.col("id").cast("string")).write.mode("overwrite").partitionBy("match_id").parquet(root)
    before, context = spark.conf.get(LISTING_TASKS), spark.sparkContext
    context.setJobGroup("listing", "listing of folders")
    try:
        table = read_folders(spark, root, "id long, match_id string")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(i) for i in tracker.getJobIdsForGroup("listing")]
    tasks = [tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= 2 * context.defaultParallelism < 60
    assert spark.conf.get(LISTING_TASKS) == before
    assert table.count() == 60 and table.where("id = match_id").count() == 60
