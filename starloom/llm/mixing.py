"""Mix sources to target weights by repeating or thinning out their documents.

A source's target says how many copies of each of its documents the mix should
hold on average, say 1.4. Every document gets the whole part; the fractions are
settled by pivotal rounding: two documents trade probability, weighted by their
size, until one of them is certainly in or out, and the other one goes on. The
words a source contributes thus stay within half a document of its target.

Documents are settled in small groups first; the one undecided document that
each group leaves enters the next level, until one per source remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import materialize, unused_name
from starloom.operators.joins import DEFAULT_POLICY, small_enough

# Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
GROUP_ROWS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source of ``sizes`` (source, size).

    The targets share the total size by weight. None is above ``most`` times its
    source's size; what is cut off goes to the others by weight. A NULL source
    comes last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows run over sources, not over documents.
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights))
    rows = totals.withColumn("w", weight).withColumn("cap", most * F.col("source_size"))
    # The sources that reach their limit are those with the least room per weight.
    fullest = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    weighed = F.coalesce(F.sum("w").over(earlier), F.lit(0))
    level = (F.sum("source_size").over(everything) - capped) / (F.sum("w").over(everything) - weighed)
    rows = rows.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("cap") / F.col("w"), F.col("level"))).over(everything)
    target = F.least(F.col("cap").cast("double"), F.coalesce(level * F.col("w"), F.col("cap").cast("double")))
    return rows.select("source", "source_size", target.alias("target"))


def _chance(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _trade(state: Column, new: Column) -> Column:
    """Let the undecided row and ``new`` trade size-weighted probability; one of them is settled."""
    old = state["open"]
    a_up, a_down = old["w"] * (1 - old["p"]), old["w"] * old["p"]
    b_up, b_down = new["w"] * (1 - new["p"]), new["w"] * new["p"]
    to_old, to_new = F.least(a_up, b_down), F.least(a_down, b_up)
    old_gains = new["u"] * (to_old + to_new) < to_new

    def settled(row: Column, taken: int) -> Column:
        return F.concat(state["done"], F.array(F.struct(row["row"].alias("row"), F.lit(taken).alias("extra"))))

    def next_state(row: Column, mass: Column, done: Column) -> Column:
        p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), mass / row["w"]))
        return F.struct(
            F.struct(row["u"].alias("u"), row["row"].alias("row"), row["w"].alias("w"), p.alias("p")).alias("open"),
            done.alias("done"),
        )

    return (
        F.when(old["row"].isNull(), F.struct(new.alias("open"), state["done"].alias("done")))
        .when(old_gains & (a_up <= b_down), next_state(new, b_down - a_up, settled(old, 1)))
        .when(old_gains, next_state(old, a_down + b_down, settled(new, 0)))
        .when(b_up <= a_down, next_state(old, a_down - b_up, settled(new, 1)))
        .otherwise(next_state(new, b_down + a_down, settled(old, 0)))
    )


def pivotal_round(rows: DataFrame, group: str, weight: str, chance: str, seed: int = 0) -> DataFrame:
    """``rows`` with ``extra`` = 0 or 1, 1 with the probability in ``chance``.

    In each ``group`` the sum of ``weight * extra`` differs from its expectation
    by half the largest weight at most: the last open row goes to the nearer
    side. Rows without weight get 0.
    """
    columns = rows.columns
    weighed = rows.where(F.col(weight) > 0)
    level = weighed.select(
        F.struct(*columns).alias("row"), F.col(group).alias("g"), F.col(weight).cast("double").alias("w"),
        F.col(chance).alias("p"),
    )
    counts = level.groupBy("g").agg(F.count("*").alias("n"))
    most, n_groups = counts.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()
    counts = counts.withColumnRenamed("g", "_g")
    if small_enough(counts, DEFAULT_POLICY, rows=n_groups):
        counts = F.broadcast(counts)
    level = level.join(counts, F.col("g").eqNullSafe(F.col("_g"))).drop("_g")
    decided = [rows.where(F.coalesce(F.col(weight) <= 0, F.lit(True))).withColumn("extra", F.lit(0))]
    depth = 0
    while most > 0:
        u = _chance(F.col("row"), F.lit(depth), F.lit(seed))
        groups = F.ceil(F.col("n") / GROUP_ROWS)
        part = F.pmod(F.xxhash64(F.lit(depth), F.lit(seed), F.col("row")), groups)
        items = F.struct(u.alias("u"), "row", "w", "p")
        gathered = level.groupBy("g", groups.alias("n"), part.alias("part")).agg(
            F.sort_array(F.collect_list(items)).alias("items")
        )
        kind = gathered.schema["items"].dataType.elementType.simpleString()
        row_kind = gathered.schema["items"].dataType.elementType["row"].dataType.simpleString()
        start = F.struct(
            F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<struct<row:{row_kind},extra:int>>").alias("done")
        )
        state = F.aggregate("items", start, _trade)
        settled = materialize(gathered.select("g", "n", state.alias("state")), "mixing")
        decided.append(settled.select(F.inline("state.done")).select("row.*", "extra"))
        level = settled.select("state.open.row", "g", "state.open.w", "state.open.p", "n")
        depth, most = depth + 1, -(-most // GROUP_ROWS) if most > 1 else 0
    last = (F.col("p") >= 0.5).cast("int")
    if depth:
        decided.append(level.select("row.*", last.alias("extra")))
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Copies of every document in the mix: id, ``source``, ``size`` in words, the source's size and target, ``copies``.

    The same input gives the same mix. NULL and empty texts have size 0 and get
    the whole part of their source's copies; they add no words.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = materialize(docs.select(id_column, "source", size.alias("size")), "sizes")
    targets = materialize(source_targets(rows).withColumnRenamed("source", "_source"), "targets")
    if small_enough(targets, DEFAULT_POLICY):
        targets = F.broadcast(targets)
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["_source"])).drop("_source")
    copies = F.least(F.lit(float(MAX_COPIES)), F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rows = rows.withColumn("copies", F.floor(copies)).withColumn("fraction", copies - F.floor(copies))
    rounded = pivotal_round(rows, "source", "size", "fraction", seed)
    return rounded.withColumn("copies", (F.col("copies") + F.col("extra")).cast("int")).drop("fraction", "extra")


def apply_mix(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; rows that share an id are taken alike."""
    number = unused_name(docs, "copies")
    copies = mix_sources(docs, id_column).groupBy(id_column).agg(F.max("copies").alias(number)).where(F.col(number) > 0)
    taken = docs.join(copies, id_column)
    return taken.withColumn(number, F.explode(F.sequence(F.lit(1), number))).select(*docs.columns)
