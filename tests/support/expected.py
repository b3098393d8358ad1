"""Expected results for plans with deterministic output."""

from __future__ import annotations

from functools import cache

from furrow.plans import discover_plans, get_equivalent_sql
from tests.support import brute_force
from tests.support.compare import run_sql, to_tuples

PLANS = discover_plans()
PLANS_WITH_SQL = sorted(
    name for name, plan in PLANS.items() if get_equivalent_sql(plan)
)
PLANS_WITH_BRUTE_FORCE = sorted(name for name in PLANS if hasattr(brute_force, name))


@cache
def expected_rows(name: str, data_dir: str) -> list[tuple]:
    if name in PLANS_WITH_BRUTE_FORCE:
        return to_tuples(getattr(brute_force, name)(data_dir))
    return to_tuples(run_sql(get_equivalent_sql(PLANS[name]), data_dir))
