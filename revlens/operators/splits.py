"""Repeatable stratified sampling, the train/test/validation split and folds.

Sampling is exact: in a stratum of ``n`` rows, exactly ``ceil(p * n)`` rows are
taken, those whose seeded MD5 (see :mod:`revlens.functions.hashing`) is
smallest.  A window over whole strata would put each stratum in one task, and
one stratum can hold a third of the rows.  Instead the rows are counted per
stratum and MD5 prefix, the running counts over that small table locate the one
prefix bucket per stratum where the cut falls, and only the rows of that bucket
are ranked.  Rows of smaller prefixes are taken whole, larger ones are not.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.hashing import hash_fold, seeded_md5
from revlens.operators.joins import small_side

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]

TRAIN, TEST, VALIDATION, DROPPED = "train", "test", "validation", "dropped"


def quantile_breaks(df: DataFrame, target: str, probs: list[float] = QUARTILES) -> list[float]:
    """Sorted distinct quantiles of ``target`` (linear interpolation); at most ``len(probs)`` numbers."""
    row = df.agg(F.percentile(F.col(target), F.lit(probs)).alias("q")).first()
    return sorted(set(row["q"])) if row and row["q"] is not None else []


def stratum_of(x: Column, breaks: list[float]) -> Column:
    """1-based interval of ``x`` among ``breaks``, closed on the right.

    The first interval also holds the smallest break; a single break gives one
    stratum.  NULL ``x`` gives NULL.
    """
    stratum = F.lit(1)
    for b in breaks[1:-1]:
        stratum = stratum + F.when(x > F.lit(b), 1).otherwise(0)
    return F.when(x.isNotNull(), stratum.cast("int"))


def _sample_order(h: Column, ident: Column) -> Column:
    return F.struct(h.alias("h"), ident.alias("id"))


def stratified_selection(
    df: DataFrame,
    target: str,
    p: float,
    seed: int,
    id_col: str = S.REVIEW_ID,
    prefix_len: int = 4,
    breaks: list[float] | None = None,
) -> Column:
    """A boolean Column selecting a repeatable, exact ``p`` share of each quantile stratum of ``target``.

    The Column reads only ``target`` and ``id_col``, so it can be added to
    ``df`` or to any table derived from it row by row, without a join.  Rows
    with a NULL target are never selected.

    Three aggregate passes find, per stratum, the last selected row in hash
    order; the Column compares each row with it.  ``prefix_len`` hex digits of
    the hash form the counting buckets: 4 gives 65,536 buckets, so the one
    bucket ranked per stratum stays small up to about 10^11 rows.  Only the
    quantiles and one cut per stratum (at most four each) reach the driver.
    """
    if breaks is None:
        breaks = quantile_breaks(df, target)
    stratum = stratum_of(F.col(target), breaks)
    h = seeded_md5(seed, id_col)
    rows = df.select(stratum.alias("stratum"), h.alias("_h"), F.col(id_col)).withColumn(
        "_prefix", F.substring("_h", 1, prefix_len)
    )

    counts = rows.where(F.col("stratum").isNotNull()).groupBy("stratum", "_prefix").count()
    by_prefix = Window.partitionBy("stratum").orderBy("_prefix")
    before = F.coalesce(
        F.sum("count").over(by_prefix.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    total = F.sum("count").over(Window.partitionBy("stratum"))
    need = F.ceil(F.lit(Decimal(str(p))) * total).cast("long")
    cuts = [
        (r["stratum"], r["_prefix"], r["_take"])
        for r in counts.withColumns({"_before": before, "_need": need})
        .where(
            (F.col("_before") < F.col("_need"))
            & (F.col("_need") <= F.col("_before") + F.col("count"))
        )
        .select("stratum", "_prefix", (F.col("_need") - F.col("_before")).alias("_take"))
        .collect()
    ]

    last_taken: dict[int, tuple[str, int]] = {}
    if cuts:
        edge_filter = F.lit(False)
        for s, prefix, _ in cuts:
            edge_filter = edge_filter | ((F.col("stratum") == s) & (F.col("_prefix") == prefix))
        take = F.lit(None).cast("long")
        for s, _, n in cuts:
            take = F.when(F.col("stratum") == s, F.lit(n)).otherwise(take)
        edge_rank = F.row_number().over(Window.partitionBy("stratum").orderBy("_h", id_col))
        for r in (
            rows.where(edge_filter)
            .select("stratum", "_h", id_col, edge_rank.alias("_rank"), take.alias("_take"))
            .where(F.col("_rank") == F.col("_take"))
            .collect()
        ):
            last_taken[r["stratum"]] = (r["_h"], r[id_col])

    order = _sample_order(h, F.col(id_col))
    selected = F.lit(False)
    for s, (h_last, id_last) in last_taken.items():
        selected = selected | (
            (stratum == s) & (order <= _sample_order(F.lit(h_last), F.lit(id_last)))
        )
    return F.coalesce(selected, F.lit(False))


def stratified_sample(
    df: DataFrame,
    target: str,
    p: float,
    seed: int,
    id_col: str = S.REVIEW_ID,
    prefix_len: int = 4,
) -> DataFrame:
    """``df`` with ``stratum`` (int) and ``selected`` (boolean) from :func:`stratified_selection`."""
    breaks = quantile_breaks(df, target)
    selected = stratified_selection(df, target, p, seed, id_col, prefix_len, breaks)
    return df.withColumns({"stratum": stratum_of(F.col(target), breaks), "selected": selected})


def holdout_split(
    df: DataFrame, target: str = S.SCORE, p: float = 0.1, seeds: tuple[int, int] = (1, 2)
) -> Column:
    """The drawn split of each row as a Column: validation, test or train.

    Validation is a stratified ``p`` share of all rows (first seed); test is a
    stratified ``p`` share of the rest (second seed, strata recomputed on the
    rest); the remaining rows are train.  The Column reads only ``target`` and
    ``review_id``, so the split is added to the rows in place: no join back by
    id, hence no shuffle of the row table.
    """
    validation = stratified_selection(df, target, p, seeds[0])
    test = stratified_selection(df.where(~validation), target, p, seeds[1])
    return F.when(validation, F.lit(VALIDATION)).when(test, F.lit(TEST)).otherwise(F.lit(TRAIN))


def coverage_flags(
    rows: DataFrame,
    keys: dict[str, str],
    split_col: str = "drawn_split",
    seen_rows: DataFrame | None = None,
) -> DataFrame:
    """Flag holdout rows whose key values never occur among train rows.

    ``keys`` maps a flag column name to a key column.  Each key is tested on its
    own; NULL matches NULL.  Train rows get ``False`` flags.  The train levels
    come from ``seen_rows`` (by default ``rows``), which needs only the split
    and key columns, so a narrow table can stand in for a wide one.

    One grouping-sets aggregate collects the levels of every key in a single
    pass (combined map-side); that table is sized by the number of levels and
    is attached to the rows by size-checked broadcasts, so the rows are not
    shuffled by a hot key.
    """
    train = (rows if seen_rows is None else seen_rows).where(F.col(split_col) == TRAIN)
    cols = list(keys.values())

    def gid(col: str) -> int:
        return sum(1 << (len(cols) - 1 - p) for p, c in enumerate(cols) if c != col)

    levels = small_side(
        train.groupingSets([[c] for c in cols], *cols).agg(F.grouping_id().alias("_gid"))
    )
    out = rows
    for flag, key in keys.items():
        seen = levels.where(F.col("_gid") == gid(key)).select(
            F.col(key).alias("_seen_key"), F.lit(True).alias("_seen")
        )
        out = (
            out.join(seen, out[key].eqNullSafe(F.col("_seen_key")), "left")
            .withColumn(flag, F.col("_seen").isNull())
            .drop("_seen_key", "_seen")
        )
    return out


def assign_folds(df: DataFrame, k: int = 10, seed: int = 1, id_col: str = S.REVIEW_ID) -> DataFrame:
    """``df`` with a repeatable ``fold`` column in 0..k-1."""
    return df.withColumn("fold", hash_fold(seed, id_col, k))
