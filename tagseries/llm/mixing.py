"""Mix sources to target weights, exactly and repeatably, by a splitting tree.

Every source's documents stand in a random order on a line of words, repeated as
often as its target needs.
The mix takes each line up to its source's target and cuts it into blocks. A
tree over the output shards then deals the blocks out: at each node a
multivariate hypergeometric draw decides how many blocks of each source go left,
so every shard is a fair sample while the totals stay exact. Each shard gets its
own run of every source's permuted blocks and shuffles them locally.

Draws come from hashes, so reruns agree. Everything runs as DataFrame
expressions, and no step gathers a source's documents in one task. Null texts
have size 0 and are never taken; a null source is a source of its own, ordered
last. Identical rows share what is taken of them in equal parts.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagseries.llm.outliers import words_of

WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 4096
SHARD_BLOCKS = 256
#: Documents that a task puts in order at once.
RUN_ROWS = 10000
#: Rounds of the shuffle that puts a source's blocks in order.
SHUFFLE_ROUNDS = 16


def _size_and_slot(text: Column, source: Column, *content: Column) -> dict[str, Column]:
    """Words of a text, and a hash of the whole row that puts documents in random order."""
    return {"size": F.size(words_of(text)).cast("long"), "slot": F.xxhash64(source.isNull(), *content)}


def with_size(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with ``size`` (words) and ``slot``; columns of these names are replaced."""
    docs = docs.drop("size", "slot")
    return docs.withColumns(_size_and_slot(F.col(text), F.col(source), *(F.col(f"`{c}`") for c in docs.columns)))


def source_targets(sized: DataFrame, source: str = "source", share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(number, source, source_size, target): words to take of each source.

    Sources in code point order weigh ``weights``, repeating. Together they take ``share`` of all
    words; what goes over ``most`` times a source's size is shared again by weight among the others.
    """
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    numbered = totals.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    numbered = numbered.withColumns({
        "weight": F.array(*map(F.lit, weights))[F.col("number") % len(weights)].cast("double"), "cap": most * F.col("source_size"),
        "budget": share * F.sum("source_size").over(everything)})
    # sources reach their caps in this order as the level rises; the level is right where the next one stays below its cap
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    rest = F.col("budget") - F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = rest / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = numbered.withColumn("level", level)
    right = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "number", "level"))).over(everything)["level"]
    return levels.select("number", "source", "source_size", F.least("cap", F.coalesce(right * F.col("weight"), F.col("cap"))).alias("target"))


def _log_factorial(n: str) -> str:
    """SQL for ln(n!) by Stirling's series, eight steps up where it is exact to ten digits."""
    y = f"({n} + 8D)"
    steps = " * ".join(f"({n} + {k}D)" for k in range(1, 8))
    return f"(({y} - 0.5D) * ln{y} - {y} + 0.9189385332046727D + 1 / (12 * {y}) - 1 / (360 * pow({y}, 3)) - ln({steps}))"


def _drawn(chance: str) -> str:
    """SQL for a hypergeometric draw: of s.all blocks, ``n`` are of one source and s.room go left; how many of the source's do?

    The probabilities within eight deviations of the mean are summed until they pass ``chance``.
    """
    log_chance = " - ".join(["0D", *map(_log_factorial, ("k", "(n - k)", "(s.room - k)", "(s.all - n - s.room + k)"))])
    mean, share = "(s.room * (n / s.all))", "(n / s.all)"
    spread = f"(8 * sqrt(greatest(0D, {mean} * (1 - {share}) * (1 - s.room / s.all))) + 2)"
    return f"""CASE WHEN n = 0 OR s.room = 0 THEN 0L ELSE
        transform(array(greatest(0L, s.room - (s.all - n), CAST(floor({mean} - {spread}) AS BIGINT))), low ->
        transform(array(transform(sequence(low, least(n, s.room, greatest(low, CAST(ceil({mean} + {spread}) AS BIGINT)))), k -> {log_chance})), logs ->
        transform(array(transform(logs, x -> exp(x - array_max(logs)))), odds ->
        aggregate(odds, struct({chance} * aggregate(odds, 0D, (a, x) -> a + x) AS rest, low AS k),
            (a, x) -> struct(a.rest - x AS rest, IF(a.rest > x, a.k + 1, a.k) AS k), a -> least(a.k, low + size(odds) - 1)))[0])[0])[0] END"""


def split_blocks(tree: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, counts) from one row ``counts`` (blocks per source): fair and exact shares for every shard."""
    nodes = tree.select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("end"), "counts")
    chance = f"(shiftrightunsigned(xxhash64({seed}L, first, end, size(s.left)), 11) / 9007199254740992D)"
    total = "aggregate(counts, 0L, (a, n) -> a + n)"
    left = F.expr(f"""aggregate(counts, struct(CAST(array() AS ARRAY<BIGINT>) AS left,
        CAST(floor({total} * ((end - first) div 2) / (end - first)) AS BIGINT) AS room, {total} AS all), (s, n) ->
        transform(array({_drawn(chance)}), k -> struct(concat(s.left, array(k)) AS left, s.room - k AS room, s.all - n AS all))[0], s -> s.left)""")
    for _ in range(ceil(log2(max(shards, 1)))):
        halves = F.expr("""IF(end - first = 1, array(struct(first, end, counts)), array(
            struct(first, first + (end - first) div 2 AS end, left AS counts),
            struct(first + (end - first) div 2 AS first, end, zip_with(counts, left, (n, k) -> n - k) AS counts)))""")
        nodes = nodes.withColumn("left", F.when(F.expr("end - first > 1"), left)).select(F.explode(halves).alias("half")).select("half.*")
    return nodes.select(F.col("first").alias("shard"), "counts")


def shuffled(number: str, count: str, *key: str) -> Column:
    """Where ``number`` (0 ... ``count`` - 1) goes in a permutation that depends on ``key``; all are SQL.

    Each round pairs up all numbers, and a hash of the pair says whether its two trade places. So no
    table of blocks and no sort are needed, whatever the count.
    """
    parts = ", ".join(("r", *key))
    other = f"pmod(pmod(xxhash64({parts}), {count}) - x, {count})"
    swap = f"xxhash64({parts}, greatest(x, {other})) & 1 = 1"
    return F.expr(f"aggregate(sequence(1, {SHUFFLE_ROUNDS}), CAST({number} AS BIGINT), (x, r) -> IF({swap}, {other}, x))")


def draw_mixture(sized: DataFrame, targets: DataFrame, source: str = "source", seed: int = 11) -> DataFrame:
    """(slot, size, copies, round, begins, words, shard, place): what the mix takes, piece by piece.

    ``sized`` comes from ``with_size``. A piece is the part of a document (of its ``copies`` identical
    rows) within one block, in one ``round`` of its source's line; ``begins`` marks the piece with its first word.
    """
    slots = sized.where("size > 0").groupBy(F.col(source).alias("source"), "slot", "size").agg(F.count("*").alias("copies"))
    targets = targets.withColumns({"words": F.round("target").cast("long")}).withColumn("blocks", F.ceil(F.col("words") / BLOCK_WORDS))
    runs = slots.groupBy("source").agg(F.ceil(F.count("*") / RUN_ROWS).alias("runs"))
    plan = targets.join(runs, targets["source"].eqNullSafe(runs["source"])).select("number", targets["source"].alias("from"), "source_size", "words", "blocks", "runs").checkpoint()
    slots = slots.join(plan, slots["source"].eqNullSafe(plan["from"])).drop("source", "from").withColumn("run", F.pmod("slot", "runs")).checkpoint()
    # a document's place on its source's line: the runs before it, and the documents before it in its run
    length = F.col("size") * F.col("copies")
    sums = slots.groupBy("number", "run").agg(F.sum(length).alias("length"))
    earlier = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "run", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("before"))
    in_run = Window.partitionBy("number", "run").orderBy("slot", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = slots.withColumn("inside", F.coalesce(F.sum(length).over(in_run), F.lit(0))).join(sums, ["number", "run"])
    start = F.col("before") + F.col("inside") + F.col("round") * F.col("source_size")
    rounds = F.expr("sequence(0, CAST(greatest(0, (words - 1) div source_size) AS INT))")
    spans = (placed.withColumn("round", F.explode(rounds)).withColumn("start", start).where("start < words")
             .withColumn("end", F.least(F.col("start") + length, F.col("words"))))
    pieces = spans.withColumn("block", F.explode(F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(end - 1) div {BLOCK_WORDS}"))))
    taken = F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.greatest("start", F.col("block") * BLOCK_WORDS)
    pieces = pieces.select("number", shuffled("block", "blocks", f"{seed}L", "number").alias("rank"), "slot", "size", "copies", "round", taken.alias("words"),
                           (F.expr(f"start div {BLOCK_WORDS}") == F.col("block")).alias("begins"))

    counts = plan.agg(F.array_sort(F.collect_list(F.struct("number", "blocks"))).alias("sources"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("all")).checkpoint()
    shards = max(1, ceil(counts.first()["all"] / SHARD_BLOCKS))
    tree = split_blocks(counts.select("sources", F.expr("transform(sources, s -> s.blocks)").alias("counts")), shards, seed)
    shares = tree.select("shard", F.posexplode("counts").alias("at", "count")).join(F.broadcast(counts.select(F.posexplode("sources").alias("at", "of"))), "at")
    before = F.coalesce(F.sum("count").over(Window.partitionBy("at").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = (shares.select("shard", F.col("of.number").alias("number"), "count", before.alias("first")).where("count > 0")
             .select("shard", "number", F.explode(F.expr("sequence(first, first + count - 1)")).alias("rank")))
    place = F.xxhash64(F.lit(seed), "number", "rank", "slot", "round")
    return pieces.join(ranks, ["number", "rank"]).select("slot", "size", "copies", "round", "begins", "words", "shard", place.alias("place"))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: whole documents, each as often as its source's target needs, in shards in random order.

    A document is taken whole where the mix takes its first word.
    """
    # documents travel in one column, so that theirs and the draw's can't clash
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    doc = F.col("doc")
    sized = packed.withColumns({"source": doc[source], **_size_and_slot(doc[text], doc[source], doc)})
    drawn = draw_mixture(sized.select("source", "size", "slot"), source_targets(sized, **settings)).where("begins")
    mixed = sized.join(drawn.select("slot", "size", "shard", "place"), ["slot", "size"])
    return mixed.repartition("shard").sortWithinPartitions("shard", "place").select("doc.*")
