"""Capture executed physical plans, including those hidden from a result by materialized tables."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def executed_plans(spark):
    """Yield an object whose ``text`` holds, on exit, the plans of all queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    plans = SimpleNamespace(text="")
    yield plans
    for execution in iter_executions():
        if execution.executionId() <= baseline_id:
            break
        plans.text += execution.physicalPlanDescription()
