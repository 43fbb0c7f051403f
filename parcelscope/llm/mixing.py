"""Mixing sources to target weights along a curriculum.

Every source gets a share of all words by its weight.  A source too small
for its share is repeated, up to a limit, and what it cannot give goes to
the others.  Each source is a stream of its documents in a random but fixed
order, repeated as needed and cut at its target.  The weight of a source may
rise or fall during training: the schedule is integrated, and inverting the
integral turns a document's place in its source's stream into a place in
training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored
from parcelscope.operators.sizing import bounded_broadcast

WORD = "[^\\x20\\x09-\\x0D]+"
# Sources in order take these weights in turn, and these slopes: a source's
# weight goes from (1 - slope) to (1 + slope) times its average in training.
WEIGHTS = (1, 2, 3)
SLOPES = (-0.5, 0.0, 0.5)
REPEATS = 3
# Documents of a source whose places are worked out together.
RUN = 4096


def _turn(values: tuple, number: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col(number) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, slopes: tuple = SLOPES,
                   repeats: int = REPEATS) -> DataFrame:
    """Words each source should give: one row per source.

    ``sizes`` has ``source`` and ``size``.  Sources are taken by code point,
    null last.  The targets add up to all words, and none exceeds
    ``repeats`` times its source's size.
    """
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
        .withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", _turn(weights, "number").cast("double"))
        .withColumn("slope", _turn(slopes, "number").cast("double")), "sources")
    each, limit = 0.0, F.col("source_size") * repeats
    while True:  # ends: a source at its limit stays there as the others' part grows
        full = F.col("weight") * each > limit
        total, held, rest = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        part = (total - held) / rest if rest else each
        if part <= each:
            break
        each = part
    return sources.withColumn("target", F.least(F.lit(each) * F.col("weight"), limit.cast("double")))


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, slopes: tuple = SLOPES,
                  repeats: int = REPEATS) -> DataFrame:
    """What the mix takes of every document, and when.

    Returns one row per row of ``docs`` (columns ``doc_id``, ``source`` and
    ``text`` are used): ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target``, ``taken`` (words, repeats counted; the last
    document of a source's stream is cut at the target), ``copies`` (how
    often the mix begins the document) and ``positions`` (0 to 1, where in
    training each copy comes).  A null or empty text has size
    0 and is never taken.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "sizes")
    sources, _ = bounded_broadcast(source_targets(sizes, weights, slopes, repeats))
    order = F.xxhash64("doc_id", "size")
    placed = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
              .drop(sources["source"]).withColumn("order", order)
              # Runs follow each other in the order of the hash.
              .withColumn("run", F.expr(f"cast(floor((shiftrightunsigned(order, 11) / "
                                        f"{float(1 << 53)}D) * ceil(docs / {RUN}.0D)) as long)")))
    runs = (placed.groupBy("number", "run").agg(F.sum("size").alias("run_size"))
            .withColumn("before", F.sum("run_size").over(Window.partitionBy("number").orderBy("run"))
                        - F.col("run_size")).drop("run_size"))
    inside = (Window.partitionBy("number", "run").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.col("before") + F.sum("size").over(inside) - F.col("size")
    whole = F.expr("CASE WHEN source_size > 0 THEN cast(floor(round(target) / source_size) as long) "
                   "ELSE 0 END")
    # By time t, t (1 - slope) + slope t^2 of the target is due.
    due = "least((k * source_size + start + size / 2.0D) / greatest(target, 1.0D), 1.0D)"
    times = F.expr(f"""transform(filter(sequence(0, {repeats}), k -> k < copies), k -> CASE
        WHEN slope = 0 THEN {due}
        ELSE (slope - 1 + sqrt((1 - slope) * (1 - slope) + 4 * slope * {due})) / (2 * slope) END)""")
    return (placed.join(runs, ["number", "run"]).withColumn("start", start)
            .withColumn("whole", whole)
            .withColumn("left", F.round("target").cast("long") - F.col("whole") * F.col("source_size")
                        - F.col("start"))
            .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(
                F.col("whole") + (F.col("left") > 0).cast("long")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least("size", "left")))
                    .cast("long").alias("taken"), F.col("copies").cast("long").alias("copies"),
                    times.alias("positions")))


def arrange(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: whole, as often as it begins
    them, sorted by their places in training.

    Rows that agree in id, source and size count once in the mix's favour, so
    give rows whose ids repeat an id of their own before mixing.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    taken, _ = bounded_broadcast(mix.where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.col("positions").alias("_positions")).dropDuplicates(["_id", "_source", "_size"]))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))
                      & F.col("source").eqNullSafe(F.col("_source")) & (size == F.col("_size")))
            .select(*docs.columns, F.explode("_positions").alias("_position"))
            .orderBy("_position").drop("_position"))
