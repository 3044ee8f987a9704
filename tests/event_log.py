"""Capture executed plans and metrics from Spark's event log, including work before checkpoints and writes."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@dataclass
class ExecutionMetrics:
    """Each execution's final plan, totals across tasks, and each stage's shuffle rows read per task."""

    plans: dict[int, dict] = field(default_factory=dict)
    rows_read: int = 0
    shuffle_bytes: int = 0
    rows_by_task: dict[int, list[int]] = field(default_factory=dict)

    def operators(self) -> Iterator[dict]:
        pending = list(self.plans.values())
        while pending:
            node = pending.pop()
            yield node
            if not node["nodeName"].startswith("Reused"):
                pending += node["children"]

    def scans_of(self, name: str) -> int:
        return sum(
            name in node["metadata"].get("Location", "") for node in self.operators()
        )

    def sorts_by(self, column: str) -> int:
        return sum(
            node["simpleString"].startswith(f"Sort [{column}#")
            for node in self.operators()
        )


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Write the block's event log to ``folder`` and yield metrics that are populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as lines:
        for event in map(json.loads, lines):
            if "sparkPlanInfo" in event:
                metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
            elif task_metrics := event.get("Task Metrics"):
                shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.rows_by_task.setdefault(event["Stage ID"], []).append(
                    shuffle_rows_read
                )
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffle_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
