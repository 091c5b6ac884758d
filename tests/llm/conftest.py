import pytest

from tests.llm.support import get_physical_plan
from tillroll.sources import tables


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate table written during a test."""
    plans = []
    original_write_table = tables.write_table

    def record_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        return original_write_table(df, *args)

    monkeypatch.setattr(tables, "write_table", record_plan_and_write)
    return plans
