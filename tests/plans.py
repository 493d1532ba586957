"""Helpers for inspecting a DataFrame's physical plan and its operators' runtime metrics."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def create_non_adaptive_session(
    spark: SparkSession, broadcast_bytes: int = 32 << 20
) -> SparkSession:
    """Create a session with adaptive query execution (AQE) and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.shapegrid.broadcastBytes", broadcast_bytes)
    return session


def operators(plan: DataFrame | JavaObject) -> Iterator[JavaObject]:
    node = (
        plan._jdf.queryExecution().executedPlan()
        if isinstance(plan, DataFrame)
        else plan
    )
    yield node
    children = node.children()
    for index in range(children.size()):
        yield from operators(children.apply(index))


def find_shuffles(df: DataFrame, type_name: str) -> list[JavaObject]:
    """Return the shuffle exchanges whose schema contains ``type_name``, such as ``array<float>``."""
    exchanges = (node for node in operators(df) if node.nodeName() == "Exchange")
    return [node for node in exchanges if type_name in node.schema().catalogString()]


def find_scans(plan: DataFrame | JavaObject, column: str) -> list[JavaObject]:
    scans = (
        node for node in operators(plan) if node.nodeName().startswith("Scan parquet")
    )
    return [node for node in scans if column in list(node.schema().fieldNames())]


def get_metric(node: JavaObject, name: str) -> int:
    return node.metrics().apply(name).value()
