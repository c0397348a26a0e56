"""Measure the cost of the Spark actions in a `with` block using stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class QueryCost:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    # Mean rows read per task, for the stage where it is highest. Stages that only compute global
    # aggregates are excluded because they do not retain their input rows.
    rows_per_task: float = 0.0


@contextmanager
def cost_of(spark) -> Iterator[QueryCost]:
    """Yield a `QueryCost` whose metrics are populated when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    cost = QueryCost()
    sc.addJobTag(job_tag)
    try:
        yield cost
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In long sessions the status store evicts skipped stages first, and those have no cost.
        if sc.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        cost.shuffled_rows += stage.shuffleWriteRecords()
        cost.shuffled_bytes += stage.shuffleWriteBytes()
        cost.written_rows += stage.outputRecords()
        if stage.shuffleWriteRecords() + stage.outputRecords() > stage.numTasks():
            rows_read = stage.inputRecords() + stage.shuffleReadRecords()
            cost.rows_per_task = max(cost.rows_per_task, rows_read / stage.numTasks())
