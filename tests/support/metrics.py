"""Helpers for inspecting a query's executed physical plan and runtime metrics."""


def executed_nodes(df) -> list:
    """Execute ``df`` and return the operators in its final physical plan."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def shuffle_row_counts(df) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    shuffles = (node for node in executed_nodes(df) if node.nodeName() == "Exchange")
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def _walk_plan(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from _walk_plan(child)
