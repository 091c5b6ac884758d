"""Conform and report on multi-venue booking, payment and customer data with Apache Spark."""

from tillroll.plans.warehouse import Warehouse
from tillroll.session import build_session
from tillroll.sources.feeds import Feeds

__all__ = ["Feeds", "Warehouse", "build_session"]
