"""Licence notices in paragraphs: a trained classifier, then a comparison.

A logistic regression over word n-grams names the licence family of each
paragraph.  It is trained on altered copies of known notices and on ordinary
paragraphs of the corpus, which teach it the class "unknown".  A prediction
stands only if the paragraph names that family and shares enough n-grams with
one of its notices.

A paragraph is a line or a run of lines, as notices are often wrapped.  Texts
that cannot hold a notice are dropped first, inside their rows; only the few
others are cut into runs.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.license_templates import NAMES, NOTICES
from parcelscope.llm.storage import computed_once, stored

# Altered copies of each notice, and corpus documents whose paragraphs serve
# as counter-examples, at most.
COPIES = 60
OTHERS = 300
# A family is named from this probability on; below it the class is unknown.
SURE = 0.7
# Share of a notice's n-grams that must occur in the paragraph.
SHARED = 0.6
# N-grams that a further line must add to a notice.
LINE = 3
# Divisors tried to calibrate the scores on examples left out of the fit.
TEMPERATURES = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0)

# Lines of a long text that are cut into runs together.
BLOCK = 1000


@dataclass
class LicenseModel:
    """Weights of every n-gram of a notice by family ("unknown" is the first)."""

    families: list[str]
    grams: list[int]
    weights: list[list[float]]
    intercepts: list[float]
    temperature: float
    notices: list[tuple[str, list[int]]]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}.]+|\\.(?=\\P{N}|$)"), lambda w: w != "")


def _with_grams(docs: DataFrame) -> DataFrame:
    """Replace ``words`` by ``grams``: a hash per word and per pair of neighbours."""
    docs = computed_once(docs, "hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    return computed_once(docs, "grams", F.expr(
        "concat(hashes, zip_with(slice(hashes, 1, greatest(size(hashes) - 1, 0)), "
        "slice(hashes, 2, greatest(size(hashes) - 1, 0)), (v, w) -> xxhash64(v, w)))")).drop("hashes")


def _names_family() -> Column:
    """Whether ``words`` hold one of the names of ``family``."""
    text = F.concat(F.lit(" "), F.concat_ws(" ", "words"), F.lit(" "))
    named = F.lit(False)
    for family, names in NAMES.items():
        held = [text.contains(f" {name} ") for name in names]
        named = F.when(F.col("family") == family, F.exists(F.array(*held), lambda h: h)).otherwise(named)
    return named


def _longs(values: Iterable[int]) -> str:
    """An SQL array of whole numbers (the smallest one has no literal)."""
    return "array(" + ", ".join(f"cast('{v}' as long)" for v in values) + ")"


def _doubles(values: Iterable[float]) -> str:
    return "array(" + ", ".join(f"{v!r}D" for v in values) + ")"


def fit_licenses(docs: DataFrame) -> LicenseModel:
    """Fit the classifier to altered notices and to paragraphs of ``docs``.

    A quarter of the examples is left out of the fit and calibrates the
    probabilities.
    """
    families = ["unknown", *NOTICES]
    rows = [(family, float(families.index(family)), text) for family, texts in NOTICES.items()
            for text in texts]
    known = (docs.sparkSession.createDataFrame(rows, "family string, label double, text string")
             .select("family", "label", _words(F.col("text")).alias("words")))
    notices = [(r.family, sorted(set(r.grams))) for r in _with_grams(known).collect()]
    grams = sorted({g for _, of in notices for g in of})

    # Each copy but the first lacks about one word in eight.  Those that lost
    # the family's name are no examples of it.
    altered = (known.select("family", "label", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"),
                            "words").withColumn("words", F.expr(
        "filter(words, (w, i) -> copy = 0 OR pmod(xxhash64(copy, i, w), 8) > 0)"))
               .where(_names_family()).select("label", "words"))
    sample = (docs.where("text IS NOT NULL").select("doc_id", "text")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(OTHERS))
    others = (sample.select(F.explode(F.split("text", "\n")).alias("line"))
              .where("NOT lower(line) RLIKE 'licen[cs]e'")
              .select(F.lit(0.0).alias("label"), _words(F.col("line")).alias("words")))
    has = F.expr(f"transform({_longs(grams)}, g -> cast(array_contains(grams, g) as double))")
    examples = stored(_with_grams(altered.union(others))
                      .select("label", has.alias("has"), (F.xxhash64("grams") % 4 == 0).alias("left_out")),
                      "license-examples").select("label", "left_out", array_to_vector("has").alias("features"))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40).fit(
        examples.where("NOT left_out"))

    # The temperature that makes the left-out labels likeliest.
    scored = model.transform(examples.where("left_out")).select(
        "label", vector_to_array("rawPrediction").alias("scores"))
    losses = scored.agg(*[F.avg(F.expr(
        f"ln(aggregate(scores, 0D, (a, s) -> a + exp(s / {t}D))) - scores[cast(label as int)] / {t}D"))
        for t in TEMPERATURES]).first()
    temperature = min(zip(losses, TEMPERATURES))[1] if None not in losses else 1.0
    return LicenseModel(families, grams, model.coefficientMatrix.toArray().tolist(),
                        model.interceptVector.toArray().tolist(), temperature, notices)


def _may_hold(docs: DataFrame, notices: list[tuple[str, list[int]]]) -> DataFrame:
    """The rows whose whole text has enough n-grams of some notice; no part of
    another text can agree with one."""
    every = sorted({g for _, of in notices for g in of})
    found = computed_once(_with_grams(docs.withColumn("words", _words(F.col("text")))), "found",
                          F.expr(f"array_intersect(grams, {_longs(every)})")).drop("grams")
    least = min(SHARED * len(of) for _, of in notices)
    enough = " OR ".join(f"size(array_intersect(found, {_longs(of)})) >= {SHARED * len(of)!r}D"
                         for _, of in notices)
    return found.where(F.size("found") >= least).where(enough).drop("found")


def _runs(docs: DataFrame, longest: int) -> DataFrame:
    """Each line, and each run of lines that a notice could be wrapped over, as
    ``words``: ``row``, ``doc_id``, ``paragraph`` (the first line's number) and
    ``lines``.  A line without words ends a run, and so do ``longest`` words
    between its first and last line."""
    lines = computed_once(docs, "lines", F.transform(F.split("text", "\n"), _words)).drop("text")
    # A long text goes on in blocks, each with the lines that its last run may need.
    split = (lines.select("row", "doc_id", F.posexplode(F.expr(
        f"transform(sequence(1, size(lines), {BLOCK}), s -> slice(lines, s, {BLOCK + longest + 1}))"))
        .alias("block", "each")))
    split = computed_once(split, "sizes", F.expr("transform(each, l -> size(l))"))
    from_line = F.expr(f"""transform(slice(each, 1, {BLOCK}), (l, i) -> slice(each, i + 1, aggregate(
        slice(sizes, i + 2, {longest + 1}), struct(1 AS n, 0 AS inner, sizes[i] > 0 AS more),
        (a, x) -> CASE WHEN a.more AND x > 0 AND a.inner < {longest}
                       THEN struct(a.n + 1 AS n, a.inner + x AS inner, true AS more)
                       ELSE struct(a.n AS n, a.inner AS inner, false AS more) END, a -> a.n)))""")
    return (split.select("row", "doc_id", "block", F.posexplode(from_line).alias("line", "each"))
            .where("size(each[0]) > 0").withColumn("paragraph", F.expr(f"block * {BLOCK} + line"))
            .select("row", "doc_id", "paragraph", "each", F.expr("explode(sequence(1, size(each))) AS lines"))
            .select("row", "doc_id", "paragraph", "lines", F.expr("flatten(slice(each, 1, lines)) AS words")))


def _each_once(found: DataFrame) -> DataFrame:
    """Of overlapping runs of lines, the one that agrees with most of a notice.

    A line has to add more than ``LINE`` n-grams to belong to the notice.
    """
    best = F.array_sort(F.collect_list(F.struct(
        (F.col("lines") * LINE - F.col("agreeing")).alias("rank"), "lines", "paragraph", "family",
        "probability", "shared")))
    apart = F.expr("""aggregate(runs, slice(runs, 1, 0), (kept, r) -> CASE
        WHEN exists(kept, k -> k.paragraph < r.paragraph + r.lines AND r.paragraph < k.paragraph + k.lines)
        THEN kept ELSE concat(kept, array(r)) END)""")
    return (found.groupBy("row", "doc_id").agg(best.alias("runs"))
            .select("doc_id", F.inline(apart))
            .select("doc_id", "paragraph", "family", "probability", "shared"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices: ``doc_id``, ``paragraph`` (its number), ``family``,
    ``probability`` and ``shared`` (how much of a notice agrees).

    A paragraph's number is that of the line it begins in; a notice wrapped
    over several lines is reported once.  Null and empty texts have none;
    documents without a notice give no row; repeated rows give repeated notices.
    """
    model = fit_licenses(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text <> ''")
    texts = stored(_may_hold(texts, model.notices)
                   .withColumn("row", F.monotonically_increasing_id()), "license-texts")
    # A notice has fewer words than n-grams, which leaves room for added ones.
    runs = _runs(texts, max(len(of) for _, of in model.notices))
    known = F.expr(f"array_intersect(grams, {_longs(model.grams)})")
    found = computed_once(_with_grams(runs), "found", known).drop("grams")
    # With fewer n-grams than this no notice could agree.
    least = min(SHARED * len(of) for _, of in model.notices)
    found = found.where(F.size("found") >= least)

    places = F.expr(f"transform(found, g -> cast(array_position({_longs(model.grams)}, g) as int))")
    powers = F.array(*[F.expr(
        f"exp(aggregate(places, {start!r}D, (a, p) -> a + element_at({_doubles(weights)}, p)) "
        f"/ {model.temperature}D)") for start, weights in zip(model.intercepts, model.weights)])
    scored = computed_once(computed_once(found, "places", places), "powers", powers)
    families = F.array(*map(F.lit, model.families))
    named = (scored.withColumn("best", F.array_max("powers"))
             .withColumn("probability", F.expr("best / aggregate(powers, 0D, (a, x) -> a + x)"))
             .withColumn("family", F.element_at(families, F.array_position("powers", F.col("best"))
                                                .cast("int")))
             .where((F.col("family") != "unknown") & (F.col("probability") >= SURE))
             .where(_names_family()))
    # Of each notice of the family: n-grams that agree, and their share.
    agree = F.array(*[F.when(F.col("family") == family, F.struct(
        F.size(F.expr(f"array_intersect(found, {_longs(of)})")).alias("n"), F.lit(len(of)).alias("of")))
        for family, of in model.notices])
    agree = F.filter(agree, lambda a: a.n / a.of >= SHARED)
    return _each_once(computed_once(named, "agree", agree).where("size(agree) > 0")
                      .withColumn("agreeing", F.expr("array_max(transform(agree, a -> a.n))"))
                      .withColumn("shared", F.expr("array_max(transform(agree, a -> a.n / a.of))")))
