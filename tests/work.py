"""Collect scan and shuffle metrics from the Spark event log."""

import json
import re
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    """Row counts per physical plan node and per task.

    ``nodes`` pairs each node's description with its output row count or shuffle records written.
    ``task_rows`` holds the number of shuffle records read by each task.
    """

    nodes: list[tuple[str, int]] = field(default_factory=list)
    task_rows: list[int] = field(default_factory=list)

    def scans(self, pattern=""):
        return self._rows(f"FileScan .*{pattern}")

    def shuffles(self, pattern=""):
        return self._rows(f"Exchange .*{pattern}")

    def _rows(self, pattern):
        return [row_count for node, row_count in self.nodes if re.match(pattern, node)]


@contextmanager
def measured(spark, folder):
    """Yield ``ExecutionMetrics`` for the enclosed block, populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    folder = Path(tempfile.mkdtemp(prefix="events-", dir=folder))
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    nodes_by_acc_id, row_counts = {}, {}
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if "sparkPlanInfo" in event:
            nodes_by_acc_id.update(_iter_row_metrics(event["sparkPlanInfo"]))
        if event["Event"] == "SparkListenerTaskEnd":
            if task_metrics := event.get("Task Metrics"):
                metrics.task_rows.append(
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
            for update in event["Task Info"]["Accumulables"]:
                if update["ID"] in nodes_by_acc_id:
                    row_counts[update["ID"]] = row_counts.get(update["ID"], 0) + int(
                        update["Update"]
                    )
    metrics.nodes = [
        (nodes_by_acc_id[acc_id], total)
        for acc_id, total in row_counts.items()
        if total
    ]


def _iter_row_metrics(node):
    for metric in node["metrics"]:
        if metric["name"] in ("number of output rows", "shuffle records written"):
            location = node["metadata"].get("Location", "")
            yield metric["accumulatorId"], f"{node['simpleString']} {location}"
    for child in node["children"]:
        yield from _iter_row_metrics(child)
