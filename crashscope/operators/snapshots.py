"""What a new crash snapshot changes against the published one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.operators.execution import materialize
from crashscope.operators.filters import distinct_crashes


DIGEST_BYTES = 32


def short_text(name: str) -> Column:
    """A text as binary, or its SHA-256 digest if that is shorter: equal only for equal texts, and small to shuffle."""
    digest = F.unhex(F.sha2(name, 8 * DIGEST_BYTES))
    return F.when(F.octet_length(name) > DIGEST_BYTES, digest).otherwise(F.col(name).cast("binary"))


def compare_snapshots(published: DataFrame, new: DataFrame) -> DataFrame:
    """Every crash that differs: crash_id, change, changed_columns, and factor and state in both snapshots.

    change is 'added', 'removed' or 'changed'. Null equals only null and NaN only NaN. A column that only one
    snapshot has counts as null in the other. Both sides are de-duplicated on crash_id, and the join reuses that shuffle.
    """
    columns = [c for c in dict.fromkeys([*published.columns, *new.columns]) if c != "crash_id"]
    others = {c for c, kind in [*published.dtypes, *new.dtypes] if kind != "string"}
    texts = [c for c in columns if c not in others and c not in ("factor_label", "STATENAME")]

    def side(snapshot: DataFrame, name: str) -> DataFrame:
        short = snapshot.withColumns({c: short_text(c) for c in texts if c in snapshot.columns})
        rows = distinct_crashes(short, *snapshot.columns)
        values = [(F.col(c) if c in snapshot.columns else F.lit(None)).alias(f"v{i}") for i, c in enumerate(columns)]
        return rows.select("crash_id", F.struct(*values).alias(name))

    both = side(published, "old").join(side(new, "new"), "crash_id", "full")
    differing = F.array_compact(
        F.array(*(F.when(~F.col(f"old.v{i}").eqNullSafe(F.col(f"new.v{i}")), F.lit(c)) for i, c in enumerate(columns)))
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    factor, state = columns.index("factor_label"), columns.index("STATENAME")
    return both.select(
        "crash_id",
        change.alias("change"),
        F.when(change == "changed", differing).alias("changed_columns"),
        F.col(f"old.v{factor}").alias("old_factor"),
        F.col(f"new.v{factor}").alias("new_factor"),
        F.col(f"old.v{state}").alias("old_state"),
        F.col(f"new.v{state}").alias("new_state"),
    ).filter("change is not null")


def snapshot_changes(published: DataFrame, new: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The changes by crash; with out_dir, written there with views, the states whose views have any."""
    found = compare_snapshots(published, new)
    if out_dir:
        found = materialize(found)
        views = found.select(F.explode(F.array("old_state", "new_state")).alias("view")).filter("view is not null").distinct()
        found.drop("old_state", "new_state").write.mode("overwrite").parquet(f"{out_dir}/changes")
        views.write.mode("overwrite").parquet(f"{out_dir}/views")
    return found.drop("old_state", "new_state")
