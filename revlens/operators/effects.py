"""Sequential additive-effects rating models, fitted for a whole grid of penalties.

With keys ``k_1 .. k_m``, training mean ``mu`` and penalty ``lam``, the effect
of level ``v`` of key ``j`` is::

    b_j(v) = sum over training rows with k_j = v of (y - mu - sum_{i<j} b_i(k_i))
             / (rows with k_j = v + lam)

and a prediction is ``mu + sum_j b_j(k_j)``, where a level never seen in
training contributes 0.  Each key is fitted on the residual of the keys
before it, in one forward pass.

The numerator only needs, per level, the sum ``S_j(v)`` of ``y - mu`` and, per
pair of levels of keys ``i < j``, the row count ``n_ij(u, v)``::

    b_j(v) = (S_j(v) - sum_{i<j} sum_u n_ij(u, v) b_i(u)) / (n_j(v) + lam)

So one grouping-sets aggregate over the rows (map-side combined, therefore
insensitive to hot keys) yields every sum and pair count, and all further work
runs on tables whose size is set by the number of levels, not of rows.  Each
level carries its effects for all penalties in one array, so the grid costs
neither passes over the data nor more rows.  Scores come from the same kind of sums over the scored
rows: with ``r = y - mu``::

    SSE = sum r^2 - 2 sum_j sum_v T_j(v) b_j(v) + sum_j sum_v m_j(v) b_j(v)^2
          + 2 sum_{i<j} sum_{u,v} m_ij(u, v) b_i(u) b_j(v)

where ``T``, ``m`` and ``m_ij`` are the sums and counts over the scored rows.

Levels are compared as text (integers in decimal, dates as yyyy-mm-dd), and a
NULL key value is a level of its own that matches NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.array_sums import sum_products
from revlens.operators.joins import attach
from revlens.session import stage

LEVEL = "level"


def as_level(col: Column) -> Column:
    """A key value as level text; NULL stays NULL."""
    return col.cast("string")


def training_mean(rows: DataFrame, target: str) -> float | None:
    """Mean of the target over the rows (one number to the driver)."""
    return rows.agg(F.avg(target)).first()[0]


@dataclass
class LevelSums:
    """Sums of ``y - mu`` and counts per level and per pair of levels, per row group."""

    table: DataFrame
    keys: list[str]


def level_sums(
    rows: DataFrame,
    target: str,
    keys: list[str],
    pairs: list[tuple[int, int]],
    mu: float,
    group_col: str,
) -> LevelSums:
    """One grouping-sets pass giving, per value of ``group_col``:

    * ``part = 'total'``: row count ``n``, ``s = sum(y - mu)`` and ``ss = sum((y - mu)^2)``;
    * ``part = 'single'``: ``n`` and ``s`` per level ``v`` of key ``j``;
    * ``part = 'pair'``: ``n`` per pair of levels ``(u, v)`` of keys ``(i, j)``.

    Rows with a NULL target are left out.
    """
    kc = [f"_k{x}" for x in range(len(keys))]
    keyed = rows.where(F.col(target).isNotNull()).select(
        F.col(group_col).alias("_g"),
        *[as_level(F.col(k)).alias(c) for k, c in zip(keys, kc)],
        (F.col(target) - F.lit(mu)).alias("_r"),
    )
    cols = ["_g"] + kc

    def gid(members: list[str]) -> int:
        return sum(1 << (len(cols) - 1 - p) for p, c in enumerate(cols) if c not in members)

    sets: list[tuple[str, int | None, int | None, list[str]]] = [("total", None, None, ["_g"])]
    sets += [("single", None, j, ["_g", kc[j]]) for j in range(len(keys))]
    sets += [("pair", i, j, ["_g", kc[i], kc[j]]) for i, j in pairs]
    agg = keyed.groupingSets([s[3] for s in sets], *cols).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("_r").alias("s"),
        F.sum(F.col("_r") * F.col("_r")).alias("ss"),
    )

    def case(values: list[tuple[int, Column]]) -> Column:
        out = F.lit(None)
        for g, v in values:
            out = F.when(F.col("_gid") == g, v).otherwise(out)
        return out

    part = case([(gid(m), F.lit(p)) for p, _, _, m in sets])
    i_col = case([(gid(m), F.lit(i)) for p, i, _, m in sets if i is not None]).cast("int")
    j_col = case([(gid(m), F.lit(j)) for p, _, j, m in sets if j is not None]).cast("int")
    u_col = case([(gid(m), F.col(kc[i])) for p, i, _, m in sets if i is not None]).cast("string")
    v_col = case([(gid(m), F.col(kc[j])) for p, _, j, m in sets if j is not None]).cast("string")
    table = agg.select(
        F.col("_g").alias("grp"),
        part.alias("part"),
        i_col.alias("i"),
        u_col.alias("u"),
        j_col.alias("j"),
        v_col.alias("v"),
        "n",
        "s",
        "ss",
    )
    return LevelSums(table, keys)


@dataclass
class EffectGrid:
    """Effects fitted for several settings at once, each an element of an array.

    Setting ``p`` has the penalty ``lambdas[p]`` and the training mean ``means[p]``, and is fitted on the rows of ``sums`` (of deviations from
    ``mu``) whose ``since`` is at most ``p``.  ``tables[prefix]`` holds ``(level, n_train, effects)`` for the last key of ``prefix`` (a tuple of key positions), fitted after
    the keys before it.  A level without training rows in a setting has no effect there.
    """

    mu: float
    keys: list[str]
    lambdas: list[float]
    means: list[float]
    sums: DataFrame
    path: str
    scored: DataFrame | None = None
    tables: dict[tuple[int, ...], DataFrame] = field(default_factory=dict)

    def fit_chain(self, chain: list[int]) -> list[DataFrame]:
        """Effect tables for each key of ``chain``, reusing shared prefixes."""
        out = []
        for pos in range(len(chain)):
            prefix = tuple(chain[: pos + 1])
            if prefix not in self.tables:
                self.tables[prefix] = self._fit_key(prefix)
            out.append(self.tables[prefix])
        return out

    def at(self, chain: list[int], lam: float) -> list[DataFrame]:
        """``(level, n_train, effect)`` of each key of ``chain`` for one penalty."""
        p = self.lambdas.index(float(lam))
        return [t.select(LEVEL, F.col("n_train")[p].alias("n_train"), F.col("effects")[p].alias("effect")) for t in self.fit_chain(chain)]

    def _fit_key(self, prefix: tuple[int, ...]) -> DataFrame:
        j = prefix[-1]
        parts = F.collect_list(F.struct("since", "n", "s")).alias("_parts")
        base = self.sums.where((F.col("part") == "single") & (F.col("j") == j)).groupBy(F.col("v").alias(LEVEL)).agg(parts)
        explained = []
        for pos, i in enumerate(prefix[:-1]):
            pair = self.sums.where((F.col("part") == "pair") & (F.col("i") == i) & (F.col("j") == j)).select("since", "u", "v", "n")
            earlier = self.tables[prefix[: pos + 1]].select(F.col(LEVEL).alias("_u"), F.col("effects").alias("b"))
            explained.append(
                pair.join(earlier, pair["u"].eqNullSafe(earlier["_u"])).select(F.col("v").alias("key"), "since", F.col("n").cast("double").alias("slope"), "b")
            )
        if explained:
            known = sum_products(reduce(DataFrame.unionByName, explained))
            base = base.join(known, base[LEVEL].eqNullSafe(known["key"]), "left").drop("key")
        else:
            base = base.withColumn("sums", F.lit(None).cast("array<double>"))

        def effect(setting: Column) -> Column:
            left = setting["s"] - setting["n"] * (setting["mean"] - F.lit(self.mu)) - F.coalesce(setting["known"], F.lit(0.0))
            return F.when(setting["n"] > 0, left / (setting["n"] + setting["lam"]))

        def total(name: str, kind: str) -> Column:
            own = lambda p: F.aggregate(F.filter("_parts", lambda x: x["since"] <= p), F.lit(0).cast(kind), lambda t, x: t + x[name])
            return F.transform(F.sequence(F.lit(0), F.lit(len(self.lambdas) - 1)), own)

        numbers = lambda values: F.array(*[F.lit(float(x)) for x in values])
        base = base.select(LEVEL, "sums", total("n", "long").alias("n_train"), total("s", "double").alias("_s"))
        settings = F.arrays_zip(
            F.col("n_train").alias("n"), F.col("_s").alias("s"), F.col("sums").alias("known"), numbers(self.means).alias("mean"), numbers(self.lambdas).alias("lam")
        )
        known = F.coalesce("sums", F.transform("n_train", lambda n: F.lit(0.0)))
        table = base.withColumn("sums", known).select(LEVEL, "n_train", F.transform(settings, effect).alias("effects"))
        return stage(table, f"{self.path}/effects_{'_'.join(map(str, prefix))}-{uuid4().hex[:12]}")


def fit_effect_grid(
    rows: DataFrame,
    target: str,
    keys: list[str],
    chains: list[list[int]],
    lambdas: list[float],
    path: str,
    group_col: str,
    fit_group: str,
) -> EffectGrid:
    """Fit every chain of keys (positions into ``keys``) for every penalty.

    ``rows`` carries a ``group_col`` telling fitting rows (``fit_group``) from
    the others; the others are only summed, for scoring by :func:`grid_sse`.
    """
    mu = training_mean(rows.where(F.col(group_col) == fit_group), target)
    sums = level_sums(rows, target, keys, chain_pairs(chains), mu, group_col)
    staged = stage(sums.table.withColumn("since", F.lit(0)), f"{path}/level_sums")
    lambdas = [float(x) for x in lambdas]
    grid = EffectGrid(mu, keys, lambdas, [mu] * len(lambdas), staged.where(F.col("grp") == fit_group), path, scored=staged)
    for chain in chains:
        grid.fit_chain(chain)
    return grid


def chain_pairs(chains: list[list[int]]) -> list[tuple[int, int]]:
    """The pairs of keys that fitting the chains needs."""
    return sorted({(c[a], c[b]) for c in chains for a, b in combinations(range(len(c)), 2)})


def grid_sse(grid: EffectGrid, models: dict[str, list[int]], score_group: str) -> DataFrame:
    """``(model, lam, sse, n_scored)``: squared error of each model on the scored rows.

    Each model is a chain of key positions already fitted in ``grid``; levels
    unseen in fitting contribute 0.
    """
    scored = grid.scored.where(F.col("grp") == score_group)
    terms: dict[str, DataFrame] = {}
    members = []
    for model, chain in models.items():
        for pos, j in enumerate(chain):
            last = tuple(chain[: pos + 1])
            own = grid.tables[last].select(F.col(LEVEL).alias("_v"), F.col("effects").alias("b"))
            name = f"single {last}"
            members.append((model, name))
            if name not in terms:
                single = scored.where((F.col("part") == "single") & (F.col("j") == j)).select("v", "n", "s")
                terms[name] = single.join(own, single["v"].eqNullSafe(own["_v"])).select(F.col("n").alias("slope"), F.col("b").alias("a"), "b", (-2 * F.col("s")).alias("offset"))
            for before in range(pos):
                first = tuple(chain[: before + 1])
                name = f"pair {first} {last}"
                members.append((model, name))
                if name in terms:
                    continue
                pair = scored.where((F.col("part") == "pair") & (F.col("i") == chain[before]) & (F.col("j") == j)).select("u", "v", "n")
                earlier = grid.tables[first].select(F.col(LEVEL).alias("_u"), F.col("effects").alias("a"))
                joined = pair.join(own, pair["v"].eqNullSafe(own["_v"])).join(earlier, pair["u"].eqNullSafe(earlier["_u"]))
                terms[name] = joined.select((2 * F.col("n")).alias("slope"), "a", "b", F.lit(0.0).alias("offset"))
    spark = grid.sums.sparkSession
    total, n_scored = scored.where(F.col("part") == "total").agg(
        F.coalesce(F.sum("ss"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    rows = reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("key"), F.col("slope").cast("double").alias("slope"), "a", "b", "offset") for name, t in terms.items()])
    changes = {row["key"]: np.array(row["sums"]) for row in sum_products(rows).collect()}
    out = []
    for model in models:
        change = sum((changes[t] for m, t in members if m == model and t in changes), np.zeros(len(grid.lambdas)))
        out += [(model, lam, float(total) + float(c), int(n_scored)) for lam, c in zip(grid.lambdas, change)]
    return spark.createDataFrame(out, "model string, lam double, sse double, n_scored long")


def rmse_from_sse(sse: Column, n: Column) -> Column:
    return F.when(n > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / n))


def predict(
    rows: DataFrame, mu: float, key_effects: list[tuple[str, DataFrame]], out_col: str = "prediction"
) -> DataFrame:
    """Add ``mu + sum of effects`` and ``n_unseen`` (keys whose level has no effect).

    ``key_effects`` pairs each key column with its ``(level, effect)`` table
    for one penalty.  The tables have one row per level, so each join keeps the
    row count, and they are broadcast when their counted size allows, so the
    scored rows are never shuffled.  The tables should be cheap to read (written
    or checkpointed), since each is counted before it is joined.
    """
    out = rows
    pred = F.lit(mu)
    unseen = F.lit(0)
    for idx, (key, table) in enumerate(key_effects):
        lvl, eff = f"_lvl{idx}", f"_eff{idx}"
        t = table.select(F.col(LEVEL).alias(lvl), F.col("effect").alias(eff))
        out = attach(out, t, as_level(out[key]).eqNullSafe(F.col(lvl)), materialize=False).drop(lvl)
        pred = pred + F.coalesce(F.col(eff), F.lit(0.0))
        unseen = unseen + F.when(F.col(eff).isNull(), 1).otherwise(0)
    effs = [f"_eff{idx}" for idx in range(len(key_effects))]
    return out.withColumns({out_col: pred, "n_unseen": unseen.cast("int")}).drop(*effs)
