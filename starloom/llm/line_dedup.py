"""Remove lines that an earlier line repeats, exactly or with a few characters changed.

Equal lines are found by hash. Longer lines may differ in more characters. For
similar ones, every line is cut into one segment more than the edits allowed, so one segment survives any such change,
moved by a few characters at most. Lines are indexed by their segments and
length, and probed with the substrings that can match a line of each possible
length. Only lines that meet another one there are read again and compared by
edit distance, which stops as soon as the limit is passed.

All of it is DataFrame operations. A line is only asked whether some earlier
line is near, so the pairs within a group of similar lines are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import materialize

# Edits allowed from each length on; of two lines, the shorter one counts.
# Lines below the first length must be equal: a changed character makes them another line.
EDITS = {30: 1, 100: 2, 300: 3}
# A line that makes up more than this share of all lines is looked up at its first place only.
# There are at most 1 / COMMON_SHARE such lines.
COMMON_SHARE = 1 / 5000
_HAS_WORD = r"[^\x20\x09-\x0D]"


def _allowed(length: Column) -> Column:
    """Edits allowed for a line of this length."""
    allowed = F.lit(0)
    for least, edits in sorted(EDITS.items()):
        allowed = F.when(length >= least, edits).otherwise(allowed)
    return allowed


def _substrings(edits: int) -> list[Column]:
    """Which substrings of a line to look up among lines that allow ``edits``.

    One struct each: how much ``shorter`` the other line is, which ``segment`` of
    it the substring could be, and by how many characters it is shifted here.
    With ``i`` edits before a segment at most ``edits - i`` follow it, which
    bounds the shift from both sides.
    """
    found = []
    for shorter in range(edits + 1):
        for segment in range(edits + 1):
            rest = edits - segment
            for shift in range(max(-segment, shorter - rest), min(segment, shorter + rest) + 1):
                found.append((edits, shorter, segment, shift))
    names = ("edits", "shorter", "segment", "shift")
    return [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, values)]) for values in found]


def _choices(length: Column) -> Column:
    """The substrings to take from a line of this length: those for its own edits and, just above a limit, for fewer."""
    below: list[Column] = []
    chosen = None
    for least, edits in sorted(EDITS.items()):
        own = _substrings(edits)
        mine = F.when(length < least + edits, F.array(*below, *own)).otherwise(F.array(*own))
        chosen = mine if chosen is None else F.when(length >= least, mine).otherwise(chosen)
        below = own
    return chosen


def _lines(rows: DataFrame) -> DataFrame:
    """Every line that holds a word, with its place and a hash whose lowest bit is 0."""
    lines = rows.select("id", "row", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    return lines.where(F.col("line").rlike(_HAS_WORD)).withColumn("hash", F.xxhash64("line").bitwiseAND(F.lit(-2)))


def _index_keys(lines: DataFrame) -> DataFrame:
    """Index entries of ``lines``, and their probes for lines that may be shorter.

    ``key`` is equal for substrings that could be the same segment of a line of
    one length. ``line`` is the line's hash, plus 1 for an index entry.
    """
    # The substrings to take are data, not code, so the compiled loop stays small; the length is counted once.
    probes = lines.select("hash", "line", F.char_length("line").alias("length")).where(F.col("length") >= min(EDITS))
    probes = probes.select("hash", "line", "length", F.inline(_choices(F.col("length"))))
    other, parts, segment = F.col("length") - F.col("shorter"), F.col("edits") + 1, F.col("segment")
    # The last segments are the longer ones.
    base, short = F.floor(other / parts).cast("int"), parts - other % parts
    start = segment * base + F.greatest(F.lit(0), segment - short) + F.col("shift")
    probes = probes.select(
        "hash", "line", "length", other.alias("other"), "edits", "segment",
        start.alias("start"), (base + F.when(segment >= short, 1).otherwise(0)).alias("size"),
        F.when((F.col("shorter") == 0) & (F.col("shift") == 0), 1).otherwise(0).cast("long").alias("entry"),
    )
    fits = (_allowed(F.col("other")) == F.col("edits")) & (F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("length"))
    piece = F.substring("line", F.col("start") + 1, F.col("size"))
    return probes.where(fits).select(
        F.xxhash64("other", "segment", piece).alias("key"), F.col("hash").bitwiseOR(F.col("entry")).alias("line")
    )


def _without_common(lines: DataFrame, first: DataFrame) -> DataFrame:
    """``lines`` without the later places of very common ones."""
    total = first.agg(F.sum("n")).first()[0] or 0
    common = first.where(F.col("n") > total * COMMON_SHARE).select("hash", F.struct("id", "row", "pos").alias("first"))
    place = F.struct("id", "row", "pos")
    return lines.join(F.broadcast(common), "hash", "left").where(F.col("first").isNull() | (F.col("first") == place))


def _near_earlier(rows: DataFrame, first: DataFrame) -> DataFrame:
    """Hashes of lines whose first occurrence follows a similar line."""
    keys = _index_keys(_without_common(_lines(rows), first))
    line, entry = F.col("line").bitwiseAND(F.lit(-2)), F.col("line").bitwiseAND(F.lit(1))
    group = Window.partitionBy("key")
    met = keys.withColumns({"low": F.min(line).over(group), "high": F.max(line).over(group), "entry": F.max(entry).over(group)})
    met = met.where("low != high and entry = 1").groupBy("key", line.alias("hash")).agg((F.max(entry) == 1).alias("own"))
    met = materialize(met, "line-keys")

    wanted = first.join(met.select("hash").distinct(), "hash").groupBy("id", "row").agg(
        F.collect_list(F.struct("pos", "hash")).alias("wanted")
    )
    found = _join_rows(rows, wanted, "inner").select(F.split("text", "\n", -1).alias("lines"), "id", "row", "wanted")
    found = found.select("id", "row", "lines", F.inline("wanted")).select(
        "hash", F.struct("id", "row", "pos").alias("at"), F.get("lines", F.col("pos")).alias("line")
    ).withColumn("length", F.char_length("line"))
    met = met.join(found, "hash")
    earlier = met.select(*[F.col(c).alias(f"other_{c}") for c in met.columns])
    most = max(EDITS.values())
    # -1, for too many edits, becomes one more than any line allows; a range test would compare the lines twice.
    edits = F.pmod(F.levenshtein("line", "other_line", most), F.lit(most + 2))
    near = (
        (F.col("key") == F.col("other_key"))
        & (F.col("other_at") < F.col("at"))
        & (F.col("own") | F.col("other_own"))
        & (edits <= _allowed(F.least("length", "other_length")))
    )
    return met.join(earlier, near, "left_semi").select("hash").distinct()


def _join_rows(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on row and id, a NULL id included. Spark deals out ``rows`` once for all joins made here, and never sorts their texts."""
    found = found.withColumnsRenamed({"id": "_id", "row": "_row"}).hint("shuffle_hash")
    return rows.join(found, (rows["row"] == found["_row"]) & rows["id"].eqNullSafe(found["_id"]), how).drop("_id", "_row")


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", count_column: str = "lines_removed"
) -> DataFrame:
    """``docs`` with repeated lines cut from the text, and ``count_column``.

    Lines end at a line feed. A line goes when a line at a smaller id, or further
    up in the same text, is equal to it, or differs in no more characters than
    ``EDITS`` allows for their length. This is judged on the input, so
    a chain of small changes goes up to its first line. Lines without a word
    stay. A NULL text stays NULL; a NULL id comes before all others. Rows equal in
    id and text are treated alike. Other columns are passed on, whatever their
    names; one named like ``count_column`` is replaced.
    """
    others = [c for c in docs.columns if c.lower() not in (id_column.lower(), text.lower(), count_column.lower())]
    rest = [F.struct(*[docs[f"`{c}`"] for c in others]).alias("rest")] if others else []
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text]).alias("row"), docs[text].alias("text"), *rest)
    places = materialize(_lines(rows).select("id", "row", "pos", "hash"), "lines")
    first = places.groupBy("hash").agg(F.min(F.struct("id", "row", "pos")).alias("first"), F.count("*").alias("n"))
    first = materialize(first.select("hash", "first.*", "n"), "first-lines")

    stays = first.join(_near_earlier(rows, first), "hash", "left_anti").select(F.struct("id", "row", "pos").alias("place"))
    later = places.join(stays, F.struct("id", "row", "pos").eqNullSafe(stays["place"]), "left_anti")
    removed = later.groupBy("id", "row").agg(F.sort_array(F.collect_set("pos")).alias("removed"))
    cut = F.when(F.col("removed").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("removed")))
    columns = {c: F.col(f"rest.`{c}`") for c in others} | {id_column: F.col("id"), text: cut}
    given = [c for c in docs.columns if c.lower() != count_column.lower()]
    return _join_rows(rows, removed, "left").select(
        *[columns[c].alias(c) for c in given], F.coalesce(F.size("removed"), F.lit(0)).alias(count_column)
    )


def _without(text: Column, removed: Column) -> Column:
    """Cut the lines at the sorted positions ``removed``: take the lines between each two of them."""
    lines = F.split(text, "\n", -1)
    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda p: p + 1))
    ends = F.concat(removed, F.array(F.size(lines)))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.slice(lines, s["a"] + 1, s["b"] - s["a"]))
    return F.array_join(F.flatten(kept), "\n")
