"""Account-lifecycle analytics for a subscription business, on Apache Spark."""

from tenantry.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
