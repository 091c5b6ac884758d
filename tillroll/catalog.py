"""Registry of runnable jobs, merges and streaming flows, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from tillroll import plans
from tillroll.plans.incremental import customers, months, quarantine, upserts
from tillroll.plans.ingest import landing
from tillroll.plans.privacy import forgetting
from tillroll.streaming import flows

MERGES = {
    "raw": landing.land,
    "ticket_states": upserts.merge_ticket_states,
    "people": upserts.merge_people,
    "bookings": upserts.merge_bookings,
    "history": upserts.merge_history,
    "payments": quarantine.merge_payments,
    "mart": months.merge_mart,
    "customer_changes": customers.merge_customer_changes,
    "erasure": forgetting.merge_with_erasure,
}

FLOWS = {
    "settlements": flows.distinct_settlements,
    "reservations": flows.reservation_states,
    "payments": flows.payment_placement,
    "hourly_money": flows.hourly_money,
    "monthly_takings": flows.monthly_takings,
    "delivery_spells": flows.delivery_spells,
    "erasure": flows.people_with_erasure,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules. Each takes a SparkSession and the raw feed directory."""
    module_names = [
        info.name for info in walk_packages(plans.__path__, "tillroll.plans.")
    ] + ["tillroll.streaming.queries"]
    modules = [
        import_module(name) for name in module_names if name.endswith(".queries")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
