"""Helpers for inspecting Spark physical plans."""

import re

from pyspark.sql import DataFrame

_UNSCALABLE_OPERATORS = {
    "a join of every row with every other": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a Python function in a column expression": r"BatchEvalPython|ArrowEvalPython",
    "a whole group in one Python call": r"FlatMap(Co)?GroupsIn",
    "a window over a whole table": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if ``df`` has been collected, otherwise the initial plan."""
    lines, skip_indent = [], None
    # Skip the indented initial plan that AQE prints after the final plan of the query and each subquery.
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if skip_indent is None or indent <= skip_indent:
            skip_indent = indent if line.endswith("+- == Initial Plan ==") else None
            lines.append(line)
    return "\n".join(lines)


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each Parquet scan in the plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def get_output_row_counts(df: DataFrame, operator: str) -> list[int]:
    """Return the output row count of each plan node named ``operator``. Call after collecting ``df``."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == operator:
            counts.append(node.longMetric("numOutputRows").value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def require_scalable_plan(df: DataFrame) -> DataFrame:
    """Assert that the plan has no operator that fails to scale to large tables, then return ``df``."""
    plan = get_physical_plan(df)
    violations = [
        description
        for description, pattern in _UNSCALABLE_OPERATORS.items()
        if re.search(pattern, plan)
    ]
    assert not violations, f"The plan has {violations}:\n{plan}"
    return df
