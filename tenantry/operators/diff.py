"""Cell-by-cell comparison of two versions of a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenantry.functions.columns import derive_columns


def diff_reports(
    published: DataFrame, recomputed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``measure`` whose value differs, treating a row missing from one side as null.

    The measures are the non-key columns of the recomputed report.
    """
    measures = [name for name in recomputed.columns if name not in keys]
    before = published.unpivot(list(keys), measures, "measure", "published_value")
    after = recomputed.unpivot(list(keys), measures, "measure", "recomputed_value")
    changed = before.join(after, [*keys, "measure"], "full").where(
        "NOT published_value <=> recomputed_value"
    )
    return derive_columns(changed, difference="recomputed_value - published_value")
