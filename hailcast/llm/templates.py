"""Removing lines that are made from a template, such as licence and navigation lines.

Lines are sorted into a tree of fixed depth, as log lines are: by their number of words, then by
their leading words, where words with a digit count as variable. In a leaf, a word stays part
of the template if enough lines have it in the same place; other places become variable. A
template recurs if enough different documents have it, with copies of a document counted once.

Only DataFrame functions are used. Words are counted before they are shuffled, and only those of
leaves that enough documents reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailcast.llm.tables import may_match, saved


def _words(line: Column) -> Column:
    """The parts of a line between ASCII white space; plain splits take a fraction of a pattern's time."""
    for space in "\t\v\f\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _lines(documents: DataFrame) -> DataFrame:
    """``row``, ``line``, its ``words``, its length in ``chars`` and that of the ``whole`` text, for each line of each text."""
    parsed = F.transform("all", lambda line: F.struct(F.length(line).alias("chars"), _words(line).alias("words")))
    # An outer explode, as Spark would evaluate the array a second time to skip empty ones.
    split = documents.select("row", F.length("text").alias("whole"), F.split("text", "\n").alias("all"))
    return split.select("row", "whole", F.posexplode_outer(parsed).alias("line", "one")).select("row", "line", "one.words", "one.chars", "whole")


def _opening(leading: int) -> Column:
    """The line's leading words, variable ones left out."""
    lead = F.transform(F.slice("words", 1, leading), lambda word: F.when(word.rlike("[0-9]"), F.lit("")).otherwise(word))
    return F.xxhash64(F.concat_ws(" ", lead))


def _in_enough(lines: DataFrame, key: str, by: str, least: int) -> DataFrame:
    """The values of ``key`` that lines with at least ``least`` different values of ``by`` have."""
    return saved(lines.groupBy(key, by).count().groupBy(key).count().filter(F.col("count") >= least).select(key))


def template_lines(documents: DataFrame, min_documents: int = 10, similarity: float = 0.8, leading: int = 3) -> DataFrame:
    """``row`` and ``line`` (its place) of the lines whose template recurs in ``documents`` (row, text).

    ``row`` is the same for equal texts and for them alone, so copies of a text count once. Every line
    with a word can have a template. At least ``similarity`` of a template's words are fixed, which by
    default means all words of a line of fewer than five. It recurs if ``min_documents`` different
    documents have it. Documents that consist of such lines for eight ninths or more are near copies, as
    two of them share 0.8 of their text: those whose longest one opens alike count once too.
    """
    placed = _lines(documents).filter(F.size("words") > 0).withColumn("opening", _opening(leading))
    placed = placed.withColumn("leaf", F.xxhash64(F.size("words"), "opening"))
    reached = _in_enough(placed, "leaf", "row", min_documents)
    common = saved(may_match(placed, "leaf", reached).filter("maybe").drop("maybe").join(reached, "leaf").dropDuplicates(["row", "line"]))

    words = common.select("row", "line", "leaf", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    place = words.withColumn("place", F.xxhash64("leaf", "at", "word"))
    fixed = saved(place.groupBy("place").agg(F.count("*").alias("seen")).filter(F.col("seen") >= min_documents).select("place"))
    # The sum of its fixed places' hashes names a template whatever order they are added in.
    templates = saved(
        place.join(fixed, "place").groupBy("row", "line", "leaf", "n")
        .agg(F.count("*").alias("fixed"), F.sum(F.col("place").cast("decimal(20,0)")).alias("sum"))
        .filter(F.col("fixed") >= similarity * F.col("n")).select("row", "line", F.xxhash64("leaf", "sum").alias("template"))
    )
    shared = saved(templates.join(_in_enough(templates, "template", "row", min_documents), "template"))
    copies = (
        shared.join(common.select("row", "line", "opening", "chars", "whole"), ["row", "line"]).groupBy("row", "whole")
        .agg(F.sum("chars").alias("covered"), F.max(F.struct("chars", "opening")).alias("longest"))
        .filter(9 * F.col("covered") >= 8 * F.col("whole")).select("row", F.col("longest.opening").alias("copied"))
    )
    counted = shared.join(copies, "row", "left").withColumn("document", F.coalesce("copied", "row"))
    return shared.join(_in_enough(counted, "template", "document", min_documents), "template").select("row", "line")


def drop_template_lines(documents: DataFrame, **options: object) -> DataFrame:
    """``documents`` without their template lines: their columns in the struct ``document``, ``n_lines`` and ``n_dropped``.

    Texts that lose no line stay as they are; null texts stay null. Equal texts lose the same lines. A
    text of template lines alone becomes empty.
    """
    row = F.xxhash64("text")
    found = template_lines(documents.select(row.alias("row"), "text"), **options)
    dropped = saved(found.groupBy(F.col("row").alias("in_row")).agg(F.collect_set("line").alias("dropped")))
    whole = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), row.alias("row"))
    joined = whole.join(dropped, F.col("row") == F.col("in_row"), "left")
    lines = F.split("document.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, at: ~F.array_contains("dropped", at)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(kept)
    return joined.select(
        F.col("document").withField("text", text).alias("document"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
