"""Lineage of published tables and files.

Jobs may share a destination, and each replaces only its own outputs. When a job changes a table,
its downstream outputs are invalidated in the same release, unless the job also refreshes them.
A release therefore never contains a report that is stale relative to its facts.
"""

from collections.abc import Collection

# Maps each table to its direct dependents. Exports, trained models and other outputs that jobs
# build from their own input are independent and are never invalidated.
DEPENDENTS = {
    "rejected_delivery": ["quarantined_record"],
    "raw_listing": ["fact_listing", "dim_host"],
    "fact_listing": [
        "avg_price",
        "avg_price_group",
        "top_listings",
        "pop_listings",
        "price_grid",
        "fact_listing_by_host",
        "fact_listing_by_location",
        "host_violation",
        "listing_version",
    ],
    "price_grid": ["heatmap", "heatmap_tile"],
}


def get_downstream_tables(changed: Collection[str]) -> set[str]:
    """Return all transitive dependents of the `changed` tables, excluding those tables themselves."""
    visited, stack = set(), list(changed)
    while stack:
        new_dependents = set(DEPENDENTS.get(stack.pop(), ())) - visited
        visited |= new_dependents
        stack += new_dependents
    return visited - set(changed)
