"""Mixing sources to target weights, with DataFrame functions alone.

The mixture is counted in blocks of equal length. Sainte-Laguë's method of highest quotients
(votes / 1, votes / 3, votes / 5, ...) gives every source a whole number of blocks, and then
every shard of the source its part of them. A shard lists its documents in a seeded order and
contributes a run of consecutive blocks from a seeded start, going round as often as needed. Since
the blocks are consecutive, short ones don't tear texts apart; they let small sources come near their targets.

Rows of documents carry only an id, a source and a size. Shards hold about 2,000 documents, so a
source with a third of the corpus is spread over many tasks; windows without a partition see one
row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailcast.llm.tables import may_match, saved, stored

WORD = r"[^\x20\x09-\x0D]+"
SHARD_DOCUMENTS = 2000


def _ratio(part: Column, whole: Column) -> Column:
    """Null where there is nothing to divide by."""
    return part / F.nullif(whole, F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """``source_size``, ``documents`` and ``target`` of every source.

    Sources by name, null last, weigh ``weights`` in turn and share the words of all of them. No
    target exceeds ``repeats`` times its source; what is over goes to the others by weight. With
    sources in order of limit per unit of weight, those that reach their limit come first.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weighed = sources.withColumn("weight", F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)])
    weighed = weighed.withColumn("limit", repeats * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    used = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - used("limit")) / (F.sum("weight").over(everything) - used("weight"))
    shared = weighed.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return shared.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * final)).select(
        "source", "source_size", "documents", "target"
    )


def apportion(parties: DataFrame, keys: list[str], within: list[str], votes: str, seats: str) -> DataFrame:
    """Add ``quota``: the whole ``seats`` of each group ``within``, given to parties by highest quotients.

    A party's quota lies within (parties / 2) / seats of its exact share, relatively, and half a
    seat. So only quotients around that share are listed and ranked, about three for each party.
    """
    group = Window.partitionBy(*within)
    slack = _ratio(F.count("*").over(group), 2 * F.col(seats))
    share = _ratio(F.col(votes) * F.col(seats), F.sum(votes).over(group))
    bounded = parties.withColumn("sure", F.coalesce(F.greatest(F.lit(0), F.floor(share * (1 - slack) - 0.5)), F.lit(0)).cast("long"))
    bounded = bounded.withColumn("most", F.ceil(share * (1 + slack) + 0.5).cast("long"))
    open_seats = bounded.withColumn("open", F.col(seats) - F.sum("sure").over(group))
    listed = open_seats.filter(F.col("most") > F.col("sure")).withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
    order = [(F.col(votes) / (2 * F.col("seat") - 1)).desc(), *(F.col(k).asc_nulls_last() for k in keys), F.col("seat")]
    won = listed.withColumn("place", F.row_number().over(group.orderBy(*order))).filter("place <= open")
    extra = won.groupBy(*(F.col(k).alias(f"won_{k}") for k in keys)).agg(F.count("*").alias("extra"))
    same = [F.col(k).eqNullSafe(F.col(f"won_{k}")) for k in keys]
    quota = (F.col("sure") + F.coalesce("extra", F.lit(0))).alias("quota")
    return bounded.join(extra, same, "left").select(*parties.columns, quota)


def _part(start: Column, end: Column) -> Column:
    """Numbers of the document's words, which lie at ``at`` in its shard, from ``start`` up to ``end``."""
    first = F.greatest(F.col("at"), start) - F.col("at")
    return F.struct(first.cast("long").alias("start"), (F.least(F.col("at") + F.col("size"), end) - F.col("at")).cast("long").alias("end"))


def _row() -> Column:
    """The same number for rows of equal id, source and text alone, nulls told apart."""
    return F.xxhash64(*(part for c in ("doc_id", "source", "text") for part in (F.col(c), F.col(c).isNull())))


def _draw(seed: int) -> Column:
    """A number drawn for the row's id, or for the whole row if it has none."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("row", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3, block: int = 2, seed: int = 11) -> DataFrame:
    """How many words the mixture takes of every document: ``doc_id, size, source_size, target, taken``.

    A document's size is its number of words; null texts have none. Blocks have ``block`` words.
    No document is taken more than ``repeats`` times. The result depends on ids, sources, sizes and ``seed`` alone, and on texts
    where ids are missing or repeated.
    """
    return _taken(documents, weights, repeats, block, seed).drop("row", "whole_copies", "parts")


def _taken(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3, block: int = 2, seed: int = 11) -> DataFrame:
    """As ``mix_sources``, with each document's ``row``, and which words are taken: ``whole_copies`` and ``parts``."""
    sizes = saved(documents.select(_row().alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, repeats)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / block).cast("long")
    sources = saved(apportion(targets.withColumn("blocks", blocks), ["source"], [], "target", "blocks"))

    named = sources.select(F.col("source").alias("of"), "source_size", "target", "documents", F.col("quota").alias("source_quota"))
    shard = F.pmod(_draw(seed), F.ceil(F.col("documents") / SHARD_DOCUMENTS))
    placed = sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", shard)
    cells = placed.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("source_quota").alias("source_quota"))
    quotas = saved(apportion(cells, ["source", "shard"], ["source"], "words", "source_quota")).select(
        F.col("source").alias("in"), F.col("shard").alias("part"), "words", "quota"
    )
    joined = placed.join(quotas, F.col("source").eqNullSafe(F.col("in")) & (F.col("shard") == F.col("part")))

    listed = Window.partitionBy("source", "shard").orderBy(_draw(seed + 1), "doc_id", "size", "row")
    at = F.coalesce(F.sum("size").over(listed.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.least(F.col("quota") * block, repeats * F.col("words"))
    first = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.greatest(F.lit(1), F.ceil(F.col("words") / block))) * block
    laid = (
        joined.withColumn("at", at).withColumn("rounds", F.coalesce(F.floor(_ratio(wanted, F.col("words"))), F.lit(0)))
        .withColumn("rest", wanted - F.col("rounds") * F.col("words")).withColumn("first", first)
    )
    last = F.col("first") + F.col("rest")
    parts = F.array(_part(F.lit(0), last - F.col("words")), _part(F.col("first"), F.least(last, F.col("words"))))
    chosen = laid.withColumn("parts", F.coalesce(F.filter(parts, lambda part: part["end"] > part["start"]), F.array()))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    copies = F.col("rounds").cast("long").alias("whole_copies")
    return chosen.select("row", "doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + length).cast("long").alias("taken"), copies, "parts")


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``number``, from 1, among rows of equal ``row``. Each task numbers its own rows, so any number may be equal."""
    read = stored(rows.withColumn("id", F.monotonically_increasing_id())).withColumn("task", F.shiftright("id", 33))
    before = Window.partitionBy("row").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = read.groupBy("row", "task").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("row", "task").orderBy("id"))
    return read.withColumn("place", place).join(counts, ["row", "task"]).withColumn("number", F.col("place") + F.col("before"))


def mixed_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The documents that the mixture takes words of, each row with its own figures.

    ``taken_words`` counts the words taken: the whole text ``whole_copies`` times, and its words from
    ``start`` up to ``end`` (numbered from 0) for each of ``parts``. These columns replace others of their name.
    Rows of equal id, source and text are interchangeable, so their figures are dealt out among them.
    """
    new = ["taken_words", "whole_copies", "parts"]
    figure = F.struct(F.col("taken").alias("taken_words"), "whole_copies", "parts").alias("figure")
    # Equal rows mostly have equal figures, which are counted rather than listed.
    counted = saved(_taken(documents, **options).groupBy("row", figure).agg(F.count("*").alias("rows")))
    earlier = Window.partitionBy("row").orderBy(F.desc("figure")).rowsBetween(Window.unboundedPreceding, -1)
    dealt = saved(
        counted.withColumn("after", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).filter("figure.taken_words > 0")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("after", "rows", "figure"))).alias("figures"))
    )
    own = [F.col(f"`{c}`") for c in documents.columns if c not in new]
    rows = documents.select(F.struct(*own).alias("document"), _row().alias("row"))
    alone = (F.size("figures") == 1) & (F.col("figures")[0]["rows"] == 1)
    single = rows.join(dealt.filter(alone), "row").select("document.*", F.col("figures")[0]["figure"].alias("figure"))
    several = dealt.filter(~alone)
    repeated = _numbered(may_match(rows, "row", several).filter("maybe").drop("maybe")).join(several, "row")
    mine = F.filter("figures", lambda f: (f["after"] < F.col("number")) & (F.col("number") <= f["after"] + f["rows"]))
    shared = repeated.select("document.*", F.get(mine, F.lit(0))["figure"].alias("figure")).filter("figure IS NOT NULL")
    return single.union(shared).select(*own, *(F.col(f"figure.{c}").alias(c) for c in new))
