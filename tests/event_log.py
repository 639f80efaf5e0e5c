"""Helpers for capturing and inspecting the Spark event log for a block of code."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events when the block exits."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    events = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield events
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, Path(log_dir, "events").read_text().splitlines())


def find_plan_nodes(events: list[dict], name: str) -> list[dict]:
    """Return the nodes with the given name from all executed plans."""

    def walk_plan(plan: dict) -> Iterator[dict]:
        yield plan
        for child in plan["children"]:
            yield from walk_plan(child)

    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    return [
        node for plan in plans for node in walk_plan(plan) if node["nodeName"] == name
    ]


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Assert that the block writes files and that no write is directly preceded by a sort."""
    with logged_events(spark) as events:
        yield
    write_inputs = [
        write["children"][0] for write in find_plan_nodes(events, "WriteFiles")
    ]
    nodes = [
        (
            node["children"][0]
            if node["nodeName"].startswith("WholeStageCodegen")
            else node
        )
        for node in write_inputs
    ]
    sorts = [node["simpleString"] for node in nodes if node["nodeName"] == "Sort"]
    assert nodes and not sorts, sorts
