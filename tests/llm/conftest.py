import pytest

from rolebook import workspace


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every intermediate DataFrame saved during the test."""
    plans, original_save = [], workspace.save

    def record_plan_and_save(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(df, path)

    monkeypatch.setattr(workspace, "save", record_plan_and_save)
    return plans
