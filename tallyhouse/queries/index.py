"""Registry of the predefined queries, keyed by name."""

from tallyhouse.queries import (
    analytics,
    audits,
    enrichment,
    loading,
    marts,
    merging,
    quality,
    streams,
)
from tallyhouse.queries.base import Query

QUERY_MODULES = (
    loading,
    enrichment,
    marts,
    merging,
    quality,
    audits,
    streams,
    analytics,
)


def discover_queries() -> dict[str, Query]:
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if hasattr(member, "is_query")
    }
