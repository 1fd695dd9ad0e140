"""Helpers for inspecting the scans, shuffles, joins and sorts in a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _nodes(node) -> Iterator:
    class_name = node.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _nodes(node.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _nodes(node.plan())
    else:
        yield node
        children = node.children()
        for i in range(children.size()):
            yield from _nodes(children.apply(i))


class ExecutedPlan:
    """Collect a DataFrame and inspect its physical plan. A reused exchange is counted only once."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.collect()
        self._nodes = list(_nodes(rows._jdf.queryExecution().executedPlan()))

    def shuffles(self) -> list[tuple[set[str], int]]:
        """Return the column names and number of records written for each shuffle."""
        exchanges = (node for node in self._nodes if node.nodeName() == "Exchange")
        return [
            (
                set(node.schema().fieldNames()),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
            for node in exchanges
        ]

    def join_keys(self) -> list[set[str]]:
        """Return the left-side join keys of each hash or sort-merge join. Keys must be plain column references."""
        joins = (
            node
            for node in self._nodes
            if node.nodeName().endswith(("HashJoin", "MergeJoin"))
        )
        return [
            {key.partition("#")[0] for key in node.leftKeys().mkString(" ").split()}
            for node in joins
        ]

    def sorts(self) -> list[set[str]]:
        """Return the output column names of each sort."""
        return [
            set(node.schema().fieldNames())
            for node in self._nodes
            if node.nodeName() == "Sort"
        ]

    def scans_of(self, table_name: str) -> int:
        """Return the number of Parquet scans of the given table."""
        scans = (
            node for node in self._nodes if node.nodeName().startswith("Scan parquet")
        )
        return sum(
            table_name in node.relation().location().rootPaths().toString()
            for node in scans
        )
