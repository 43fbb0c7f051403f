"""Benchmark passages in documents, also where their numbers or names changed.

Texts become templates: numbers, the units after them and names turn into
typed placeholders.  Windows of template words are hashed and joined, which
tells where a benchmark item may lie in a document.  The whole item is then
compared there, also where words were put in or left out: most template words
must agree, and a value may only be swapped for another one consistently.
Items whose templates say too little are compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import computed_once, stored
from parcelscope.operators.sizing import bounded_broadcast

WINDOW = 8
# Words put in or left out move the rest of an item by at most this much.
SHIFT = 4
# So many words in a row must agree for a moved part to count.
PASSAGE = 4
# A window says little unless this many of its words are ordinary ones.
ORDINARY = 5
# Share of an item's template words that must lie in the document.
COVERED = 0.6
UNITS = ["%", "cm", "cents", "days", "dollars", "euros", "feet", "g", "grams", "h", "hours",
         "inches", "kg", "kilograms", "kilometers", "km", "l", "lbs", "liters", "m", "meters",
         "miles", "min", "minutes", "ml", "mm", "months", "mph", "pounds", "seconds", "weeks",
         "yards", "years"]
PLACEHOLDERS = "('<number>', '<unit>', '<name>')"
MARKS = "!\"#$%&''()*+,-./:;<=>?@[\\\\]^_`{|}~"  # ASCII marks, quoted for SQL


def _words(text: str) -> Column:
    return F.expr(f"filter(split(coalesce(`{text}`, ''), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')")


def _bare(words: str) -> Column:
    """Words without the marks around them; a word of marks stays as it is."""
    return F.expr(f"transform({words}, w -> coalesce(nullif(trim(BOTH '{MARKS}' FROM w), ''), w))")


def _template(bare: str, words: str) -> Column:
    """Each word lower-cased, or the placeholder of its type.

    A name is a capitalised word that does not begin a sentence.
    """
    units = ", ".join(f"'{u}'" for u in UNITS)
    return F.expr(f"""transform({bare}, (w, i) -> CASE
        WHEN substring(w, 1, 1) BETWEEN '0' AND '9' THEN '<number>'
        WHEN i > 0 AND substring({bare}[i - 1], 1, 1) BETWEEN '0' AND '9' AND lower(w) IN ({units})
            THEN '<unit>'
        WHEN i > 0 AND lower(w) <> w AND substring(lower(w), 2) = substring(w, 2) AND length(w) > 1
            AND right({words}[i - 1], 1) NOT IN ('.', '!', '?', ':', '"') THEN '<name>'
        ELSE lower(w) END)""")


def with_template(docs: DataFrame, text: str = "text", places: bool = True) -> DataFrame:
    """Replace the text by ``bare`` (words without marks), ``template`` and, if
    asked for its ``places``, ``at``: the word at which each template word begins.

    Names or numbers that follow each other are one placeholder, so another
    value may have more words or fewer.
    """
    docs = computed_once(docs, "words", _words(text)).drop(text)
    docs = computed_once(docs, "bare", _bare("words"))
    docs = computed_once(docs, "each", _template("bare", "words")).drop("words")
    begins = f"i = 0 OR w <> each[i - 1] OR w NOT IN {PLACEHOLDERS}"
    if places:
        docs = computed_once(docs, "at", F.expr(
            f"filter(transform(each, (w, i) -> CASE WHEN {begins} THEN i END), i -> i IS NOT NULL)"))
    return computed_once(docs, "template", F.expr(f"filter(each, (w, i) -> {begins})")).drop("each")


def _ordinary(words: str) -> str:
    return f"size(filter({words}, w -> w NOT IN {PLACEHOLDERS}))"


def _hashes(words: str, width: str, literal: bool) -> str:
    """Every window of so many words, as a hash."""
    kind = ", 'literal'" if literal else ""
    return (f"CASE WHEN size({words}) >= {width} THEN transform(sequence(1, size({words}) - {width} + 1), "
            f"i -> xxhash64(slice({words}, i, {width}){kind})) END")


def _values(bare: str, at: str) -> str:
    """The words that each template word stands for."""
    return (f"transform({at}, (a, k) -> lower(array_join(slice({bare}, a + 1, "
            f"coalesce(get({at}, k + 1), size({bare})) - a), ' ')))")


def _forms(benchmark: DataFrame) -> DataFrame:
    """What to look for: ``form``, ``item_id``, ``item_words``, ``item_values``,
    ``item_at``, ``width`` of its windows, and whether the words are ``literal``
    and must be there as a ``whole``.

    An item is its template if a window of it has enough ordinary words.  Any
    other is looked for word for word, and as a whole template if that has
    enough of them.
    """
    items = (with_template(benchmark.where("item_id IS NOT NULL").select("item_id", "text")).distinct()
             .where("size(bare) > 0"))
    items = computed_once(items, "telling", F.expr(
        f"exists(sequence(1, greatest(size(template) - {WINDOW - 1}, 1)), "
        f"i -> {_ordinary(f'slice(template, i, {WINDOW})')} >= {ORDINARY})"))
    forms = F.expr(f"""filter(array(
        struct(false AS literal, NOT telling AS whole, template AS item_words,
               {_values('bare', 'at')} AS item_values, at AS item_at),
        struct(true AS literal, false AS whole, transform(bare, w -> lower(w)) AS item_words,
               transform(bare, w -> lower(w)) AS item_values, transform(bare, (w, i) -> i) AS item_at)),
        f -> CASE WHEN f.literal THEN NOT telling ELSE {_ordinary('template')} >= {ORDINARY} END)""")
    return (items.select("item_id", F.inline(forms))
            .withColumn("width", F.expr(f"least({WINDOW}, size(item_words))"))
            .withColumn("form", F.monotonically_increasing_id()))


def _item_windows(forms: DataFrame) -> DataFrame:
    """The windows by which each form is found: ``window``, ``form``,
    ``item_place``, ``literal``, ``width`` and whether one is ``all`` of a literal form."""
    counts = computed_once(forms, "counts", F.expr(
        f"transform(sequence(1, size(item_words) - width + 1), "
        f"i -> {_ordinary('slice(item_words, i, width)')})"))
    hashes = F.expr(f"CASE WHEN literal THEN {_hashes('item_words', 'width', True)} "
                    f"ELSE {_hashes('item_words', 'width', False)} END")
    # One window is enough to find what must be there as a whole.
    return (counts.select("*", F.posexplode(hashes).alias("item_place", "window"))
            .where(f"""CASE WHEN literal THEN true
                       WHEN whole THEN item_place = array_position(counts, array_max(counts)) - 1
                       ELSE counts[item_place] >= {ORDINARY} END""")
            .select("window", "form", "item_place", "literal", "width",
                    F.expr("literal AND width = size(item_words)").alias("all")))


def _agreeing(length: str) -> str:
    """Places of the item in passages of this length that the document has
    too: structs of ``i`` and ``d``, by how much the passage is moved.

    No word of either side counts twice; the least moved passages come first.
    """
    moves = "array(" + ", ".join(map(str, sorted(range(-SHIFT, SHIFT + 1), key=abs))) + ")"
    return f"""aggregate({moves}, cast(array() AS array<struct<i: int, d: int>>), (found, d) -> concat(found,
        transform(filter(array_distinct(flatten(transform(
            filter(sequence(0, size(item_words) - {length}), i -> place + d + i >= 0
                AND slice(words, greatest(place + d + i, 0) + 1, {length}) = slice(item_words, i + 1, {length})),
            i -> sequence(i, i + {length} - 1)))),
        i -> NOT exists(found, f -> f.i = i OR f.i + f.d = i + d)), i -> struct(i AS i, d AS d))))"""


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """Documents that hold a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  Returns one row per document and item: ``doc_id``,
    ``item_id``, ``place`` (words before the item), ``coverage`` (share of
    the item found) and ``changed`` (how many values were swapped).  Null or
    empty texts match nothing.  Items may have any length; those of up to
    eight words must be there without a gap, and of longer ones eight words in
    a row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    forms = stored(_forms(benchmark), "benchmark")
    windows = _item_windows(forms)
    kinds = sorted(map(tuple, windows.select("literal", "width").distinct().collect()))
    known, _ = bounded_broadcast(windows.drop("literal", "width"))
    split = with_template(docs.where("doc_id IS NOT NULL"), places=False)
    if any(literal for literal, _ in kinds):
        split = computed_once(split, "plain", F.expr("transform(bare, w -> lower(w))"))
    hashes = [F.expr(_hashes("plain" if literal else "template", str(width), literal))
              for literal, width in kinds or [(False, WINDOW)]]
    # Where a window is all of a literal item, its first place is enough.
    places = stored(
        split.select("doc_id", F.explode(F.array(*hashes)).alias("hashes"))
        .select("doc_id", F.posexplode("hashes").alias("place", "window")).join(known, "window")
        .withColumn("place", F.col("place") - F.col("item_place"))
        .groupBy("doc_id", "form", F.when(~F.col("all"), F.col("place")).alias("one"))
        .agg(F.min("place").alias("place")).drop("one"), "places")

    found, _ = bounded_broadcast(places)
    item_side, _ = bounded_broadcast(forms)
    near = with_template(docs.join(found, "doc_id")).join(item_side, "form")
    near = computed_once(near, "words", F.expr(
        "CASE WHEN literal THEN transform(bare, w -> lower(w)) ELSE template END"))
    near = computed_once(near, "word_at", F.expr(
        "CASE WHEN literal THEN transform(bare, (w, i) -> i) ELSE at END"))
    near = computed_once(near, "values", F.expr(_values("bare", "word_at")))
    near = computed_once(near, "passages", F.expr(_agreeing(f"least({PASSAGE}, width)")))
    near = computed_once(near.where("size(passages) > 0"), "met", F.expr("""array_union(
        filter(sequence(0, size(item_words) - 1), i -> place + i >= 0 AND item_words[i] = get(words, place + i)),
        transform(passages, p -> p.i))"""))
    # Values are compared in whole windows only: elsewhere placeholders meet by chance.
    near = computed_once(near, "sure", F.expr(_agreeing("width")))
    slots = F.expr(f"""array_distinct(transform(
        filter(sure, s -> NOT literal AND item_words[s.i] IN {PLACEHOLDERS}),
        s -> struct(item_words[s.i] AS kind, item_values[s.i] AS old, values[place + s.d + s.i] AS new)))""")
    first = "array_min(passages)"
    return (computed_once(near, "slots", slots)
            .withColumn("coverage", F.expr("size(met) / size(item_words)"))
            .where(F.col("coverage") >= F.when(F.col("whole"), 1.0).otherwise(covered))
            # Each old value stands for one new value.
            .where("size(array_distinct(transform(slots, x -> struct(x.kind, x.old)))) = size(slots)")
            .withColumn("place", F.expr(f"word_at[place + {first}.d + {first}.i] - item_at[{first}.i]"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("coverage", (-F.col("place")).alias("place"),
                                F.expr("size(filter(slots, x -> x.old <> x.new))").alias("changed")))
                 .alias("best"))
            .select("doc_id", "item_id", (-F.col("best.place")).alias("place"), "best.coverage",
                    "best.changed"))
