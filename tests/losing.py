"""Fault injection that simulates executor loss by dropping a running session's shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

SECONDS_BETWEEN_LOSSES = 0.2


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle output, causing fetch failures and retries of upstream stages.

    Each job is disrupted at most once, since Spark aborts a stage that keeps failing. On exit, asserts that at
    least one stage was retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event, disrupted_jobs = Event(), set()

    def has_retried_stage(job_id: int) -> bool:
        stages = map(
            status_tracker.getStageInfo,
            (
                job_info.stageIds
                if (job_info := status_tracker.getJobInfo(job_id))
                else ()
            ),
        )
        return any(stage and stage.currentAttemptId for stage in stages)

    def inject_shuffle_loss() -> bool:
        retried, previous_jobs = False, set()
        while not stop_event.wait(SECONDS_BETWEEN_LOSSES):
            if (
                active_jobs := set(status_tracker.getActiveJobsIds())
            ) and disrupted_jobs.isdisjoint(active_jobs):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                disrupted_jobs.update(active_jobs)
                retried = retried or any(map(has_retried_stage, previous_jobs))
                previous_jobs = active_jobs
        return retried or any(map(has_retried_stage, previous_jobs))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "No stage was computed twice."
