"""Row-change operators: snapshots of a change log, snapshot diffs, upserts and dimension merges.

Parquet folders cannot be updated in place, so every operator here is a function from
the current state (a DataFrame) and a set of changes to the next state; callers write
the result as a new version.  Comparisons of attributes are null-safe, so a change to
or from NULL counts as a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .windows import latest_per_key


def any_differs(left: str, right: str, cols: Sequence[str]) -> Column:
    """True when any of ``cols`` differs null-safely between two aliased sides."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def snapshot(change_log: DataFrame, keys: Sequence[str], order: Sequence[Column], version_col: str,
             version: int, op_col: str = "op", delete_op: str = "D") -> DataFrame:
    """The table as of ``version``: newest logged row per key up to it, keys last deleted removed."""
    upto = change_log.where(F.col(version_col) <= version)
    return latest_per_key(upto, keys, order).where(~F.col(op_col).eqNullSafe(F.lit(delete_op)))


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   change_col: str = "change_type") -> DataFrame:
    """Rows inserted, deleted or updated between two snapshots (attributes from new, from old for deletes)."""
    o = old.select(*keys, *cols).alias("o")
    n = new.select(*keys, *cols).alias("n")
    joined = o.join(n, [F.col(f"o.{k}") == F.col(f"n.{k}") for k in keys], "full_outer")
    in_old = F.col(f"o.{keys[0]}").isNotNull()
    in_new = F.col(f"n.{keys[0]}").isNotNull()
    kind = (F.when(in_new & ~in_old, "insert").when(in_old & ~in_new, "delete")
            .when(any_differs("o", "n", cols), "update"))
    pick = lambda c: F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
    return (joined.select(*[pick(k) for k in keys], kind.alias(change_col), *[pick(c) for c in cols])
            .where(F.col(change_col).isNotNull()))


def restore_rows(current: DataFrame, earlier: DataFrame, keys: Sequence[str], flag: str = "restored") -> DataFrame:
    """Current rows plus earlier rows whose key is absent now; a second run adds nothing."""
    back = earlier.join(current.select(*keys), list(keys), "left_anti")
    return (current.withColumn(flag, F.lit(False))
            .unionByName(back.select(*current.columns).withColumn(flag, F.lit(True))))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], prefer_source: Column | None = None) -> DataFrame:
    """MERGE: matched keys take the source row (or the better of both), unmatched rows of either side are kept.

    ``prefer_source`` is a condition over the aliases ``t`` and ``s`` saying when the
    source row wins for a matched key; by default it always does.  The choice uses the
    presence of each side, not ``coalesce``, so an update to NULL is not lost.
    """
    cols = target.columns
    t, s = target.alias("t"), source.select(*cols).alias("s")
    joined = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    has_t = F.col(f"t.{keys[0]}").isNotNull()
    has_s = F.col(f"s.{keys[0]}").isNotNull()
    wins = has_s & (~has_t | (prefer_source if prefer_source is not None else F.lit(True)))
    return joined.select(*[F.when(wins, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])


def scd1_merge(target: DataFrame, changes: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               stamp_col: str, change_time: str) -> DataFrame:
    """Type 1 merge of one change row per key: insert new keys, overwrite and restamp only on real change."""
    t = target.alias("t")
    c = changes.select(*keys, *tracked, F.col(change_time).alias("__ct")).alias("c")
    joined = t.join(c, [F.col(f"t.{k}") == F.col(f"c.{k}") for k in keys], "full_outer")
    has_t = F.col(f"t.{keys[0]}").isNotNull()
    has_c = F.col(f"c.{keys[0]}").isNotNull()
    take = has_c & (~has_t | any_differs("t", "c", tracked))
    out = [F.when(take, F.col(f"c.{x}")).otherwise(F.col(f"t.{x}")).alias(x) for x in [*keys, *tracked]]
    out.append(F.when(take, F.col("c.__ct")).otherwise(F.col(f"t.{stamp_col}")).alias(stamp_col))
    return joined.select(*out)


def scd2_merge(dimension: DataFrame, changes: DataFrame, keys: Sequence[str], attributes: Sequence[str],
               versioned: Sequence[str], overwritten: Sequence[str], change_time: str) -> DataFrame:
    """Hybrid type 2 merge of one change row per key, with closing, opening and overwriting applied together.

    * no active row: open one from the change;
    * a ``versioned`` column differs (null-safely): close the active row at the change
      time and open a new one;
    * otherwise an ``overwritten`` column differs: overwrite it on the active row;
    * otherwise nothing.

    Each key is classified once, and one or two output rows are generated per key with
    ``inline``, so the merge is a single join with no second pass.
    """
    meta = ["is_active", "start_date", "end_date", "last_updated_at"]
    closed = dimension.where(~F.col("is_active"))
    a = dimension.where(F.col("is_active")).alias("a")
    c = changes.select(*keys, *attributes, F.col(change_time).alias("__ct")).alias("c")
    joined = a.join(c, [F.col(f"a.{k}") == F.col(f"c.{k}") for k in keys], "full_outer")
    has_a = F.col(f"a.{keys[0]}").isNotNull()
    has_c = F.col(f"c.{keys[0]}").isNotNull()
    new_version = has_c & (~has_a | any_differs("a", "c", versioned))
    overwrite = has_c & has_a & ~new_version & any_differs("a", "c", overwritten)
    ct = F.col("c.__ct")

    def row(values: dict[str, Column]) -> Column:
        return F.struct(*[values[x].alias(x) for x in [*keys, *attributes, *meta]])

    active_values = {x: F.col(f"a.{x}") for x in [*keys, *attributes, *meta]}
    kept = dict(active_values)
    for x in overwritten:
        kept[x] = F.when(overwrite, F.col(f"c.{x}")).otherwise(F.col(f"a.{x}"))
    kept["last_updated_at"] = F.when(overwrite, ct).otherwise(F.col("a.last_updated_at"))
    closing = dict(active_values)
    closing.update(is_active=F.lit(False), end_date=ct, last_updated_at=ct)
    opened = {x: F.col(f"c.{x}") for x in [*keys, *attributes]}
    opened.update(is_active=F.lit(True), start_date=ct, end_date=F.lit(None).cast("timestamp_ntz"),
                  last_updated_at=ct)
    rows = (F.when(new_version & has_a, F.array(row(closing), row(opened)))
            .when(new_version, F.array(row(opened)))
            .otherwise(F.array(row(kept))))
    merged = joined.select(F.inline(rows))
    return closed.select(*merged.columns).unionByName(merged)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str], assignments: dict[str, Column],
                where: Column | None = None) -> DataFrame:
    """``UPDATE target SET ... FROM source WHERE keys match [AND where]``, as the next state of the target.

    ``assignments`` and ``where`` refer to the aliases ``t`` (target) and ``s`` (source).
    The source must hold at most one row per key, as a deterministic ``UPDATE ... FROM``
    requires.  Unmatched rows keep their values.
    """
    t = target.alias("t")
    s = source.alias("s")
    joined = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "left")
    matched = F.col(f"s.{keys[0]}").isNotNull()
    if where is not None:
        matched = matched & F.coalesce(where, F.lit(False))
    return joined.select(*[F.when(matched, assignments[c]).otherwise(F.col(f"t.{c}")).alias(c)
                           if c in assignments else F.col(f"t.{c}") for c in target.columns])
