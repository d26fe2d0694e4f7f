"""Mixing sources to target weights by highest quotients (Sainte-Laguë).

Each source's documents form shards, each shard's words one stream cut into equal
blocks.  Sources get whole blocks by highest quotients of their target, shards
likewise within their source, and every shard then takes its quota of blocks in a
row from a seeded start, so only the documents at the ends of that run are cut.  A
block is taken twice at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import GAP, WORD, count_words
from shelfcast.operators.common import cut_lineage

WEIGHTS = (5, 2, 1)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size) plus ``target``: its words in the mix.

    Sources weigh ``weights`` in turn, in code point order with null last, and
    share ``share`` times all words.  A target stops at ``cap`` times its source;
    the excess is shared again by weight until no target is above.  The table has
    one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    table = cut_lineage(sources.withColumn("_weight", weight))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * cap
    level = 0.0
    while True:  # the level only rises, and each turn caps at least one more source
        full = F.col("_weight") * level > limit
        taken, free = table.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0).otherwise(F.col("_weight")))).first()
        if not free:
            break
        raised = (total * share - taken) / free
        if raised <= level:
            break
        level = raised
    return table.select("source", "source_size", F.least(F.col("_weight") * level, limit).alias("target"))


def highest_quotients(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """``parties`` plus ``quota``: ``seats`` of each group dealt out by highest votes / (2k + 1).

    Each party first gets one less than its proportional share rounded down; only
    the quotients of the next four seats compete for what remains.  Ties go to
    the smaller ``party``.
    """
    everyone = Window.partitionBy(*group)
    fair = F.col(votes) * F.col(seats) / F.greatest(F.sum(votes).over(everyone), F.lit(1e-9))
    based = parties.withColumn("_base", F.greatest(F.floor(fair) - 1, F.lit(0)).cast("long"))
    left = based.withColumn("_left", F.col(seats) - F.sum("_base").over(everyone))
    bids = left.withColumn("_k", F.explode(F.array(*[F.lit(i) for i in range(4)])))
    quotient = F.col(votes) / (2 * (F.col("_base") + F.col("_k")) + 1)
    place = F.row_number().over(everyone.orderBy(quotient.desc(), party, "_k"))
    won = bids.withColumn("_won", ((place <= F.col("_left")) & (F.col(votes) > 0)).cast("long"))
    return won.groupBy(*parties.columns).agg((F.first("_base") + F.sum("_won")).alias("quota"))


def extra_words() -> list[tuple[Column, Column]]:
    """(first, end) of a document's words within the blocks its shard takes beyond whole rounds.

    Those are ``_more`` blocks in a row from block ``_start``; what passes the last of
    the ``_blocks`` goes on at the first.  So a document has two such ranges, mostly
    empty (``end`` <= ``first``) or all of it.
    """
    block = F.col("_block")
    begin, end = F.col("_start") * block, (F.col("_start") + F.col("_more")) * block
    runs = [(F.lit(0), end - F.col("_blocks") * block), (begin, end)]
    return [(F.greatest(a - F.col("_from"), F.lit(0)), F.least(b - F.col("_from"), F.col("_size"))) for a, b in runs]


def mix_sources(docs: DataFrame, seed: int = 0, block: int = 32, shard_docs: int = 4096) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, ...) for each row of ``docs``.

    ``size`` is the document's number of words (null text: 0) and ``taken`` how
    many of them the mix takes, repeats counted, never above twice the size.  The
    result follows from the rows and the seed alone.  Blocks have ``block`` words, or fewer if a source is small.  ``_from`` and the block columns
    say which words: see ``mixed_documents``.
    """
    text_key = F.xxhash64("text").alias("_text_key")
    sizes = cut_lineage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), text_key))
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    per_source = cut_lineage(per_source)
    # A source of few words needs small blocks to come near its target.
    smallest = per_source.where("source_size > 0").agg(F.min("source_size")).first()[0] or 0
    block = max(1, min(block, smallest // 64))
    targets = source_targets(per_source.select("source", "source_size"))
    everything = Window.partitionBy(F.lit(0))  # one row per source
    seats = F.round(F.sum("target").over(everything) / block).cast("long")
    quotas = highest_quotients(
        targets.withColumns({"_all": F.lit(0), "_seats": seats}), ["_all"], "source", "target", "_seats"
    ).withColumnRenamed("quota", "_source_quota")
    sources = quotas.alias("q").join(per_source.alias("p"), F.col("q.source").eqNullSafe(F.col("p.source")))
    sources = cut_lineage(
        sources.select("q.source", "q.source_size", "target", "_source_quota", F.ceil(F.col("_docs") / shard_docs).alias("_shards"))
    )

    dealt = sizes.alias("d").join(F.broadcast(sources).alias("s") if sources.count() <= 10_000 else sources.alias("s"),
                                  F.col("d.source").eqNullSafe(F.col("s.source")))
    dealt = dealt.select("d.*", "source_size", "target", "_source_quota",
                         F.pmod(F.xxhash64("doc_id", "_text_key", F.lit(seed)), F.col("_shards")).alias("_shard"))
    shard = ["source", "_shard"]
    shards = dealt.groupBy(*shard).agg(F.sum("size").alias("_length"), F.first("_source_quota").alias("_source_quota"))
    dealt_quotas = highest_quotients(shards, ["source"], "_shard", "_length", "_source_quota")
    blocks = F.greatest(F.ceil(F.col("_length") / block), F.lit(1))
    quota = F.least(F.col("quota"), 2 * blocks)
    dealt_quotas = dealt_quotas.select(
        *shard,
        blocks.alias("_blocks"),
        F.floor(quota / blocks).alias("_rounds"),
        F.pmod(quota, blocks).alias("_more"),
        F.pmod(F.xxhash64("source", "_shard", F.lit(seed)), blocks).alias("_start"),
    )
    stream = Window.partitionBy(*shard).orderBy(F.xxhash64("doc_id", "_text_key", F.lit(seed + 1)), "doc_id", "_text_key")
    placed = dealt.withColumn("_to", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("_from", F.col("_to") - F.col("size"))
    joined = placed.alias("d").join(
        dealt_quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d._shard") == F.col("q._shard"))
    )
    joined = joined.withColumns({"_size": F.col("size"), "_block": F.lit(block)})
    extra = sum(F.greatest(end - first, F.lit(0)) for first, end in extra_words())
    taken = (F.col("_rounds") * F.col("size") + extra).cast("long")
    return joined.select("d.doc_id", "d.source", "size", "source_size", "target", taken.alias("taken"),
                         "_text_key", "_size", "_from", "_block", "_blocks", "_rounds", "_more", "_start")


def mixed_documents(docs: DataFrame, seed: int = 0, block: int = 32) -> DataFrame:
    """The mix as rows of ``docs``, with its columns.

    A document appears once for each round its whole shard is taken, and once more
    with its words in the blocks taken beyond that (white space is kept).  If those are
    its beginning and its end without the middle, they are two rows, never joined.
    Documents of which nothing is taken, such as empty ones, are left out.  Rows
    equal in id and text share one decision.
    """
    plan = mix_sources(docs, seed, block).where(F.col("taken") > 0)
    plan = plan.select(F.col("doc_id").alias("_id"), "_text_key", "_size", "_from", "_block", "_blocks", "_rounds", "_more", "_start")
    plan = plan.dropDuplicates(["_id", "_text_key"])
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_doc"), "text", F.xxhash64("text").alias("_key"))
    chosen = rows.join(plan, F.col("_doc.doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text_key")))
    pieces = F.regexp_extract_all("text", F.lit(GAP[:-1] + "*" + WORD + GAP[:-1] + "*"), F.lit(0))

    def words_between(first: Column, end: Column) -> Column:
        some = F.array_join(F.slice(pieces, (first + 1).cast("int"), (end - first).cast("int")), "")
        return F.when(end - first == F.col("_size"), F.col("text")).when(end > first, some).otherwise("")

    parts = [words_between(first, end) for first, end in extra_words()]
    whole = F.array_repeat(F.col("text"), F.col("_rounds").cast("int"))
    texts = chosen.withColumn("_part", F.explode(F.concat(whole, F.array(*parts)))).where(F.col("_part") != "")
    return texts.select(*[F.col("_part").alias("text") if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns])
