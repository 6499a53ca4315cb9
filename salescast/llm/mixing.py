"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots.  The points of the golden-ratio sequence, one for
each slot, fall on the cumulated weights of the sources and give each slot its
source; so every stretch of the mix has nearly the target weights.  The n-th
slot of a source takes the n-th of as many equal blocks of its documents in
shuffled order, which starts anew when a target exceeds what the source has.

Beside a source of billions of words one of a thousand would get no slot.  So
sources of like targets share a schedule with slots of their own size, and the
schedules run side by side from the start of the mix to its end.

Everything is DataFrame operations.  Positions inside a source are sums over
shards of hashed ids, so a source of any size spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.storage import content_keyed, saved

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A target is at most so many times what the source has.
MAX_EPOCHS = 3
#: Step from one point of the schedule to the next, modulo 1.
GOLDEN = (5 ** 0.5 - 1) / 2
#: Targets that share a schedule differ by less than this factor.
TIER_FACTOR = 16
#: Slots of the smallest source of a schedule: one for each word within these bounds.
MIN_SLOTS, MAX_SLOTS = 64, 1024
#: Largest mean size of a slot in words.
SLOT_WORDS = 1 << 16
#: Slots that one task generates and ranks at once.
SLOT_CHUNK = 1 << 16
#: Parts of a source's shuffled order, each of which one task sums up.
SHARDS = 4096
#: Words in a partition of mixed documents: at most about 100 MB, less while tasks are few.
MIN_PART_WORDS, MAX_PART_WORDS = 1 << 20, 1 << 24


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """``place`` (in order of names), ``source``, ``source_size``, ``weight`` and
    ``target`` from ``source``, ``source_size``.

    Targets share the total by weight.  A target stops at ``epochs`` times the
    source's size and the others share the excess by weight, until none is
    above.  So each is the smaller of its bound and ``weight * level``; sources
    are sorted by the level at which they reach their bound, and the level is
    the first one that the sources after it do not exceed.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    reached = Window.orderBy("bound_level", "place")
    before, onward = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sizes.withColumn("place", F.row_number().over(ordered) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("bound", F.lit(float(epochs)) * F.col("source_size"))
            .withColumn("bound_level", F.col("bound") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("bound_level"), F.struct("bound_level", "place", "level")))
                        .over(everything)["level"])
            .select("place", "source", "source_size", "weight",
                    F.least("bound", F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target")))


def source_slots(targets: DataFrame) -> DataFrame:
    """Slots of the mix: ``place`` (of the source), ``rank`` (among its slots, from
    0), ``slots`` (how many it has) and ``at`` (where in the mix, from 0 to 1).

    ``targets`` has ``place`` and ``target``.  A source's interval on the
    cumulated weights spans at least one cell of a grid as fine as the smallest
    interval, so points find their source by the cell they fall into.
    """
    tier = Window.partitionBy("tier")
    smallest, total = F.min("target").over(tier), F.sum("target").over(tier)
    sources = saved(targets.filter("target > 0")
                    .withColumn("tier", F.floor(F.log(float(TIER_FACTOR), "target")))
                    .withColumn("high", F.sum("target").over(tier.orderBy("place")) / total)
                    .withColumn("low", F.coalesce(F.lag("high").over(tier.orderBy("place")), F.lit(0.0)))
                    .withColumn("cells", F.ceil(total / smallest))
                    .withColumn("n", F.ceil(F.greatest(total / SLOT_WORDS, total / smallest * F.least(
                        F.greatest(smallest, F.lit(float(MIN_SLOTS))), F.lit(float(MAX_SLOTS))))))
                    .select("place", "tier", "low", "high", "cells", "n"), "schedules")
    chunks = (sources.select("tier", "cells", "n").distinct()
              .withColumn("chunk", F.explode(F.expr(f"sequence(0, (n - 1) div {SLOT_CHUNK})")))
              .repartition("tier", "chunk"))
    points = (chunks.withColumn("slot", F.explode(F.expr(
                  f"sequence(chunk * {SLOT_CHUNK}, least(n, (chunk + 1) * {SLOT_CHUNK}) - 1)")))
              .withColumn("point", (F.col("slot") + 0.5) * GOLDEN % 1)
              .withColumn("cell", F.floor(F.col("point") * F.col("cells"))))
    # the last interval ends at 1, whatever its sum was rounded to
    last = F.lead("low").over(tier.orderBy("place"))
    intervals = (sources.withColumn("high", F.coalesce(last, F.lit(1.0)))
                 .select("place", "tier", "low", "high",
                         F.explode(F.expr("sequence(floor(low * cells), floor(high * cells))")).alias("cell")))
    drawn = saved(points.join(intervals, ["tier", "cell"]).filter("point >= low and point < high")
                  .select("place", "chunk", "slot", ((F.col("slot") + 0.5) / F.col("n")).alias("at")), "slots")
    source = Window.partitionBy("place")
    counts = (drawn.groupBy("place", "chunk").agg(F.count("*").alias("some"))
              .withColumn("slots", F.sum("some").over(source))
              .withColumn("before", F.sum("some").over(source.orderBy("chunk")) - F.col("some")))
    inside = F.row_number().over(Window.partitionBy("place", "chunk").orderBy("slot")) - 1
    return (drawn.withColumn("inside", inside).join(counts, ["place", "chunk"])
            .select("place", (F.col("before") + F.col("inside")).alias("rank"), "slots", "at"))


def mix_schedule(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> tuple[DataFrame, DataFrame]:
    """The mix, and the sources' targets.

    ``sized`` has ``row`` (unique), ``source``, ``size`` in words and ``order``,
    a hash by which documents are shuffled, and must give the same rows each
    time it is read.  The mix has a row for each stretch of a document in a
    slot: ``place`` (of the slot in the mix, from 0 to 1), ``source``, ``row``,
    ``epoch`` (how often the source started anew before), ``start`` (words of
    the source before the document), ``first_word`` and ``words``.
    """
    shards = sized.filter("size > 0").withColumn("shard", F.pmod("order", F.lit(SHARDS)))
    by_shard = saved(shards.groupBy("source", "shard").agg(F.sum("size").alias("words")), "shard-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, epochs), "targets")
    slots = saved(source_slots(targets), "ranked-slots")
    # whole words; a target below one still gives the source a word
    quotas = (targets.filter("target > 0").withColumn("quota", F.greatest(F.round("target").cast("long"), F.lit(1)))
              .join(slots.groupBy("place").agg(F.first("slots").alias("slots")), "place"))

    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_shard.select("source", "shard", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "shard").orderBy("order", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (shards.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
              .join(offsets.alias("s"), F.expr("d.source <=> s.source and d.shard = s.shard"))
              .select("row", "d.source", "size", (F.col("offset") + F.col("inside")).alias("position")))
    # each epoch repeats the source's order, until the quota is full
    repeated = (placed.alias("p").join(quotas.alias("t"), F.expr("p.source <=> t.source"))
                .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
                .withColumn("start", F.col("position") + F.col("epoch") * F.col("source_size"))
                .filter("start < quota").withColumn("end", F.least(F.col("start") + F.col("size"), "quota"))
                .select("row", "p.source", "place", "epoch", "start", "end", "quota", "slots"))

    def block_of(word: str) -> str:  # the last block that starts at or before the word
        return f"((cast({word} + 1 as decimal(18, 0)) * cast(slots as decimal(12, 0)) - 1) div quota)"

    def block_start(block: str) -> str:  # block * quota / slots, without overflow
        return f"({block} * (quota div slots) + {block} * (quota % slots) div slots)"

    blocks = (repeated.withColumn("rank", F.explode(F.expr(f"sequence({block_of('start')}, {block_of('(end - 1)')})")))
              .withColumn("low", F.greatest("start", F.expr(block_start("rank"))))
              .withColumn("high", F.least("end", F.expr(block_start("(rank + 1)"))))
              .filter("low < high"))
    mix = (blocks.drop("slots").join(slots.drop("slots"), ["place", "rank"])
           .select(F.col("at").alias("place"), "source", "row", "epoch", "start",
                   (F.col("low") - F.col("start")).alias("first_word"), (F.col("high") - F.col("low")).alias("words")))
    return mix, targets


def sized_rows(docs: DataFrame, row: Column, text: str, source: str, id_column: str) -> DataFrame:
    """``id``, ``source``, ``size``, ``order`` (by id and text) and ``row`` (unique), stored once."""
    return saved(docs.select(row.alias("row"), F.col(id_column).alias("id"), F.col(source).alias("source"),
                             word_count(F.col(text)).alias("size"), F.xxhash64(id_column, text).alias("order")), "sized")


def mixed_words(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS, text: str = "text",
                source: str = "source", id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes of the document, repeats
    included; it never exceeds ``epochs`` times the size.  Null sources are one
    source; null and empty texts have size 0 and give nothing.  Repeated rows
    are documents of their own.  The same rows give the same mix each time.
    """
    sized = sized_rows(docs, F.monotonically_increasing_id(), text, source, id_column)
    mix, targets = mix_schedule(sized, weights, epochs)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return (sized.join(taken, "row", "left").alias("d")
            .join(targets.alias("t"), F.expr("d.source <=> t.source"))
            .select(F.col("id").alias(id_column), "d.source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS, text: str = "text",
                  source: str = "source", id_column: str = "doc_id") -> DataFrame:
    """``docs`` in the order of the mix, whole, as often as the mix takes them.

    A document stands where the mix takes its first word, once for each epoch
    that does.  Those without words come once, anywhere, as they weigh nothing.
    Rows without an id and repeated rows are documents of their own.  Each
    partition is a stretch of the mix, and so is each file when the rows are
    written.
    """
    rows, key = content_keyed(docs)
    sized = sized_rows(rows, F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("number")), text, source, id_column)
    mix, targets = mix_schedule(sized, weights, epochs)
    wordless = sized.filter("size = 0").select("row", (F.pmod("order", F.lit(1 << 20)) / (1 << 20)).alias("place"), F.lit(0).alias("start"))
    turns = mix.filter("first_word = 0").select("row", "place", "start").unionByName(wordless)
    words = int(targets.agg(F.sum("target")).first()[0] or 0)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, words // MAX_PART_WORDS, min(words // MIN_PART_WORDS, tasks))
    turns = turns.select(F.col("row")["key"].alias(key), F.struct("place", "start", "row").alias(f"{key}_turn"))
    part = F.least(F.floor(F.col(f"{key}_turn")["place"] * parts), F.lit(parts - 1)).cast("int")
    # one of several equal rows serves the turns of all
    return (rows.dropDuplicates([key]).join(turns, key).repartitionById(parts, part).sortWithinPartitions(f"{key}_turn")
            .select(docs.columns))
