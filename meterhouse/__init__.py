"""A PySpark warehouse and analytics library for metered taxi trips."""

from meterhouse.settings import Period, Rules, SuspectBounds

__all__ = ["Period", "Rules", "SuspectBounds"]
