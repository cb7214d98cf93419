"""Mix sources to target weights, spread over output shards by an exact random split of block quotas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.llm.components import materialise
from fleetwise.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCKS = 1024
SHARD_WORDS = 1 << 22  # about the most words of an output shard
SEED = 11
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of runs of characters other than white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words each source should give: all words shared by weight, at most ``MOST_REPEATS`` times a source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources
    in code point order, null last, weigh 1, 2, 3, repeating.  What a source
    can't give is shared by the others by weight.  The sources that reach
    their limit are those with the least size per weight, so one pass over
    the sources in that order finds the final share: no repeated resharing.
    """
    place = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(place) - 1, F.lit(len(WEIGHTS))).cast("int") + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_REPEATS)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after))
    # The first source that stays below its limit sets the share of all later ones; theirs would be less.
    level = F.max(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))).over(everything)
    return (weighed.withColumn("share", share).withColumn("level", level)
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _with_block(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_block", F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "_size"), F.lit(BLOCKS)).cast("int"))


def _partial_draws(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each block of each source is drawn.

    A target of 2.3 times the source is two whole passes and part of a third,
    which walks the blocks in a random order and takes each that still fits.
    """
    known = blocks.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.coalesce(F.floor(F.try_divide(F.col("target") + 0.5, F.col("source_size"))), F.lit(0)).cast("int")
    order = F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(SEED), "source", "block").alias("place"), "block", "words")))
    walk = """aggregate(blocks, named_struct('room', target + 0.5D - whole * source_size, 'fit', cast(array() as array<int>)),
        (a, b) -> if(b.words <= a.room, named_struct('room', a.room - b.words, 'fit', concat(a.fit, array(b.block))), a), a -> a.fit)"""
    walked = (known.withColumn("whole", whole).groupBy("source", "source_size", "target", "whole").agg(order.alias("blocks"))
              .withColumn("fit", F.expr(walk)))
    return walked.select("source", "source_size", "target", F.explode("blocks").alias("b"), "whole", "fit").select(
        "source", "source_size", "target", F.col("b.block").alias("block"),
        (F.col("whole") + F.array_contains("fit", F.col("b.block")).cast("int")).alias("times"))


def _deal_to_shards(blocks: DataFrame, levels: int) -> DataFrame:
    """Give each draw of a block an output shard: a tree halves the draws ``levels`` times.

    At each node the draws stand in a random order and the first half goes
    left.  So each source's quota on the left is one sample of the
    multivariate hypergeometric law, the quotas add up exactly, and the blocks
    behind them are disjoint.  One row per source and block is all there is to
    deal, however large the sources, so a single task does it.
    """
    draws = blocks.withColumn("copy", F.explode(F.expr("if(times > 0, sequence(1, times), array(0))"))).coalesce(1).withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(SEED + level), "source", "block", "copy"), F.col("source"), F.col("block"), F.col("copy")))
        draws = draws.withColumn("shard", F.col("shard") * 2 + (place * 2 > F.count("*").over(node)).cast("int"))
    copy = F.when(F.col("copy") > 0, F.struct("copy", "shard"))
    return draws.groupBy("source", "source_size", "target", "block").agg(F.array_sort(F.collect_list(copy)).alias("copies"))


def draw_documents(docs: DataFrame) -> DataFrame:
    """Decide how often and where the mix takes each document.

    Sources weigh 1, 2, 3 in turn (see ``source_targets``) and the mix is as
    large as ``docs``.  Whole blocks of a source's documents are drawn without
    replacement, pass by pass.  Each source misses its target by less than its
    smallest block that wasn't taken.  Reruns agree.

    ``docs`` has ``doc_id``, ``source`` and ``_size``, a document's words.
    Returns its columns with ``source_size``, ``target`` and ``copies``: an
    array with the number and the output shard of each copy, empty if the mix
    leaves the document out.  A null source is a source of its own; rows with
    equal doc_id and size share their fate.
    """
    placed = _with_block(docs)
    blocks = materialise(placed.groupBy("source", F.col("_block").alias("block")).agg(F.sum("_size").alias("words")), "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    words, sources = blocks.agg(F.coalesce(F.sum("words"), F.lit(0)), F.count_distinct(F.struct("source"))).first()
    levels = min((words // SHARD_WORDS).bit_length(), (sources * BLOCKS).bit_length())  # a block is never split
    dealt = materialise(_deal_to_shards(_partial_draws(blocks, targets), levels), "draws")
    dealt = dealt.select(F.col("source").alias("_source"), F.col("block").alias("_of_block"), *(F.col(c).alias(f"_{c}") for c in ("source_size", "target", "copies")))
    matched = placed.join(dealt, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of_block")))
    return matched.drop("_block", "_source", "_of_block")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, shard by shard in random order.

    Returns the columns of ``docs``; a document may appear up to three times.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")  # kept apart, so that no name clashes
    drawn = draw_documents(docs.select("doc_id", "source", word_count(F.col("text")).alias("_size"), row))
    copies = drawn.withColumn("_copy", F.explode("_copies"))
    dealt = copies.repartition(F.col("_copy.shard"))
    return dealt.sortWithinPartitions(F.col("_copy.shard"), F.xxhash64(F.lit(SEED), "doc_id", "_copy.copy")).select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("_size"))
    drawn = draw_documents(materialise(docs, "sizes"))
    return drawn.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                        (F.col("_size") * F.size("_copies")).alias("taken"))
