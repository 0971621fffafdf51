"""Mixing the documents of several sources to target amounts of text.

The words of a source, its documents one after the other, form blocks of a
fixed length. The mix is a row of slots, cut into output shards. Each shard
draws the sources of its slots at random in proportion to the targets, which
makes the counts of a shard multinomial. A source's slots take its blocks in a
pseudorandom order that is computed from the slot's number, and start a new
order when all blocks are used.

All steps are joins, groupings and windows over bounded groups; a source may
hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantkit.llm.staging import stage

BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 14
_RANGES = 1024  # a source's rows are numbered in so many parts
_CELL = 1 << 16  # slots that one row unfolds to at most
_ROUNDS = 24
_BLANKS = " \\t\\n\\x0B\\f\\r"


def word_count(text: Column) -> Column:
    """Number of words (runs of non-blank characters); 0 for null."""
    marks = F.regexp_replace(text, f"[^{_BLANKS}]++[{_BLANKS}]*+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets for rows (source, source_size), one for each source.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share ``share`` times the sum of all sizes. No target exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.
    Columns: source, source_no, source_size, target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    )
    # With the sources in order of cap / weight, those cut at their caps come first.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * share
    levels = (
        numbered.withColumn("cap", F.col("source_size") * F.lit(most))
        .withColumn("level", (budget - before) / after)
        .withColumn("capped", F.col("cap") <= F.col("weight") * F.col("level"))
    )
    level = F.min_by(F.when(~F.col("capped"), F.col("level")), F.when(~F.col("capped"), F.col("cap") / F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * level)
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _running_start(rows: DataFrame, group: str, part: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows of the group as ``name``.

    ``part`` cuts each group into ordered parts: only the parts' sums are
    gathered by group, and only the rows of one part are sorted together.
    """
    sums = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inside.join(starts, [group, part]).withColumn(name, F.col("_base") + F.col("_inside")).drop("_base", "_inside")


def shuffled_index(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom order of 0 .. ``size`` - 1 that depends on ``key``.

    A swap-or-not shuffle: each round pairs the indexes up and swaps a pair or
    leaves it, so every round, and the whole, maps the range onto itself.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        coin = F.xxhash64(F.greatest(at, partner), turn, *key) % 2 == 0
        return F.when(coin, partner).otherwise(at)

    return F.aggregate(F.array(*[F.lit(k) for k in range(_ROUNDS)]), index.cast("long"), swap)


def _tickets(quotas: DataFrame, amount: Column) -> DataFrame:
    """Rows (ticket, source_no, nth): ``amount`` of them for each source, with tickets from 0 without gaps."""
    earlier = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    first = quotas.select("source_no", amount.alias("_n")).withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cells = first.where("_n > 0").withColumn("_cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(_CELL).cast("long"))))
    unfolded = cells.repartition("source_no", "_cell").withColumn(
        "nth", F.explode(F.sequence("_cell", F.least(F.col("_cell") + _CELL, F.col("_n")) - 1))
    )
    return unfolded.select((F.col("_first") + F.col("nth")).alias("ticket"), "source_no", "nth")


def draw_blocks(sources: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as rows (slot, shard, source_no, block), one for each block taken.

    ``sources`` has source_no, blocks (how many the source has) and slots (how
    many the mix takes). Slots that a source draws beyond its number go to
    sources that drew too few, so every source gets exactly its number.
    """
    tickets = stage(_tickets(sources, F.col("slots")), "tickets")
    total = tickets.count()
    draws = (
        tickets.sparkSession.range(total)
        .withColumnRenamed("id", "slot")
        .withColumn("ticket", F.pmod(F.xxhash64("slot", F.lit(seed)), F.lit(max(total, 1))))
        .join(tickets.select("ticket", "source_no"), "ticket")
        .select("slot", F.floor(F.col("slot") / SHARD_SLOTS).alias("shard"), "source_no", F.lit(1).alias("one"))
    )
    drawn = stage(_running_start(draws, "source_no", "shard", ["slot"], "one", "nth"), "draws")
    counts = stage(
        sources.join(drawn.groupBy("source_no").agg(F.count("*").alias("got")), "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))),
        "drawn-counts",
    )
    known = drawn.join(counts, "source_no")
    kept = known.where("nth < slots").select("slot", "shard", "source_no", "nth")
    # The nth slot too many goes to the nth one missing.
    too_many = _tickets(counts, F.greatest(F.col("got") - F.col("slots"), F.lit(0))).withColumnRenamed("nth", "over")
    missing = _tickets(counts, F.greatest(F.col("slots") - F.col("got"), F.lit(0))).select("ticket", F.col("source_no").alias("to"), F.col("nth").alias("open"))
    moved = (
        known.where("nth >= slots")
        .withColumn("over", F.col("nth") - F.col("slots"))
        .join(too_many, ["source_no", "over"])
        .join(missing, "ticket")
        .join(counts.select(F.col("source_no").alias("to"), F.col("got").alias("had")), "to")
        .select("slot", "shard", F.col("to").alias("source_no"), (F.col("had") + F.col("open")).alias("nth"))
    )
    passed = F.floor(F.col("nth") / F.col("blocks"))
    block = shuffled_index(F.col("nth") % F.col("blocks"), F.col("blocks"), F.col("source_no"), passed, F.lit(seed))
    return kept.union(moved).join(sources, "source_no").select("slot", "shard", "source_no", block.alias("block"))


def mix_documents(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    order: Sequence[str] = ("doc_id",),
    weights: Sequence[int] = (3, 1, 2),
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """For each row of ``docs``, which of its words the mix takes and how often.

    ``size`` is the number of words of a row, for instance ``word_count("text")``.

    Columns: doc (the row as a struct), size, source_size, target, and parts:
    an array of (first, last, times) in ascending order, word numbers from 0.
    No word is taken more than twice. Documents without words, among them null
    texts, have no parts. The seed and the rows decide the mix, however they
    are partitioned; equal rows may trade places.
    """
    rows = stage(
        docs.select(F.struct("*").alias("doc"), size.alias("size"), F.monotonically_increasing_id().alias("row")),
        "documents-to-mix",
    )
    sizes = rows.groupBy(F.col(f"doc.{source}").alias("source")).agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = stage(
        source_targets(sizes, weights)
        .withColumn("blocks", blocks)
        .withColumn("slots", F.coalesce(F.round(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)) * blocks), F.lit(0)).cast("long")),
        "sources",
    )
    keys = rows.select("row", "size", F.col(f"doc.{source}").alias("source"), *[F.col(f"doc.{c}").alias(f"_by{k}") for k, c in enumerate(order)])
    keyed = keys.join(sources.select("source", "source_no"), keys["source"].eqNullSafe(sources["source"])).drop("source")
    by = [f"_by{k}" for k in range(len(order))]
    part = F.pmod(F.xxhash64(*by), F.lit(_RANGES))
    placed = _running_start(keyed.where("size > 0").withColumn("part", part), "source_no", "part", [*by, "size", "row"], "size", "start")
    used = draw_blocks(sources.select("source_no", "blocks", "slots"), seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    at = F.col("block") * block_words
    touched = placed.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    ).select(
        "source_no",
        "block",
        "row",
        F.greatest(at - F.col("start"), F.lit(0)).alias("first"),
        (F.least(at + block_words - F.col("start"), F.col("size")) - 1).alias("last"),
    )
    parts = touched.join(used, ["source_no", "block"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last", "times"))).alias("parts"))
    facts = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        rows.join(facts, rows[f"doc.{source}"].eqNullSafe(facts["_source"]))
        .join(parts, "row", "left")
        .select("doc", "size", "source_size", "target", F.coalesce("parts", F.array().cast(parts.schema["parts"].dataType)).alias("parts"))
    )


def words_taken(parts: Column) -> Column:
    """The number of words that ``parts`` take, repeats counted."""
    return F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n + (p["last"] - p["first"] + 1) * p["times"])


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix: each row of ``mix_documents`` as the stretches of text that it takes.

    Adjacent parts stay together, so a document that is taken whole comes out
    as it was. What is taken twice comes out as two rows.
    """

    def stretches(times: int) -> Column:
        def extend(done: Column, part: Column) -> Column:
            end = F.element_at(done, -1)
            longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(end["first"].alias("first"), part["last"].alias("last"))))
            fresh = F.concat(done, F.array(F.struct(part["first"].alias("first"), part["last"].alias("last"))))
            return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] + 1 == part["first"]), longer).otherwise(fresh)

        empty = F.array().cast("array<struct<first:bigint,last:bigint>>")
        return F.aggregate(F.filter("parts", lambda p: p["times"] >= times), empty, extend)

    pieces = mixed.select("doc", "size", F.explode(F.concat(stretches(1), stretches(2))).alias("piece"))
    whole = (F.col("piece.first") == 0) & (F.col("piece.last") == F.col("size") - 1)
    body = F.regexp_replace(F.col(f"doc.{text}"), f"^[{_BLANKS}]+", "")
    words = F.split(body, f"(?<=[{_BLANKS}])(?=[^{_BLANKS}])")
    cut = F.array_join(F.slice(words, (F.col("piece.first") + 1).cast("int"), (F.col("piece.last") - F.col("piece.first") + 1).cast("int")), "")
    taken = F.when(whole, F.col(f"doc.{text}")).otherwise(cut)
    fields = [c for c in mixed.schema["doc"].dataType.names]
    return pieces.select(*[taken.alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in fields])
