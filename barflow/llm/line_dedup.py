"""Line deduplication in content-defined chunks: repeated runs of lines go, wherever they stand in a document.

A rolling hash over the hashes of neighbouring lines decides after which lines a
chunk ends.  The decision depends on the lines alone, so an inserted or deleted
line moves only the boundaries next to it, and a passage of many documents is cut
alike in all of them.  Its edges, and passages too short to fill a chunk, are found by
looking up every pair of neighbouring lines.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.staging import staged

#: Marks a boundary while a text is being cut; a text that holds it already stays one chunk.
_CUT = "\x00\x1e\x00"
#: A chunk is common if it makes up more than one in so many places, which leaves fewer such chunks than that.
_COMMON = 1000
#: The places of a common chunk are dealt over so many parts of a join.
_PARTS = 64


def line_chunks(text: Column) -> Column:
    """The text as an array of chunks, of three lines on average; joined by line breaks they give it back.

    A chunk ends after a line whose rolling hash is below those of both neighbours,
    so every chunk but the first and last has two lines or more, and few have many.
    """
    lines = F.split(text, "\n", -1)
    n = F.size(lines)
    before = F.concat(F.array(F.lit("")), F.slice(lines, F.lit(1), n - 1))
    rolling = F.zip_with(lines, before, lambda line, last: F.xxhash64(F.xxhash64(last), F.xxhash64(line)))
    none = F.array(F.lit(None).cast("long"))
    last, following = F.concat(none, F.slice(rolling, F.lit(1), n - 1)), F.concat(F.slice(rolling, F.lit(2), n), none)
    least = F.zip_with(rolling, F.zip_with(last, following, lambda a, b: F.least(a, b)), lambda own, other: own < other)
    # least() skips nulls, so a text's first and last line have one neighbour.
    cut = lambda line, end: F.concat(line, F.when(end, F.lit(_CUT)).otherwise(F.lit("\n")))
    marked = F.regexp_replace(F.array_join(F.zip_with(lines, least, cut), ""), f"({_CUT}|\n)\\z", "")
    return F.when(F.contains(text, F.lit(_CUT)), F.array(text)).otherwise(F.split(marked, _CUT, -1))


def line_pairs(text: Column) -> Column:
    """Every two neighbouring lines of the text, joined by their line break."""
    lines = F.split(text, "\n", -1)
    n = F.size(lines)
    pair = lambda line, following: F.concat(line, F.lit("\n"), following)
    return F.zip_with(F.slice(lines, F.lit(1), n - 1), F.slice(lines, F.lit(2), n), pair)


def _pair_chunks(text: Column) -> Column:
    """For every pair of neighbouring lines the place of the chunk that holds both, or null across a boundary."""
    size = lambda chunk: F.size(F.split(chunk, "\n", -1))
    within = F.transform(line_chunks(text), lambda c, i: F.concat(F.array(F.lit(None).cast("int")), F.array_repeat(i, size(c) - 1)))
    return F.slice(F.flatten(within), F.lit(2), F.size(F.split(text, "\n", -1)))


def _joined(rows: DataFrame, listed: DataFrame, common: DataFrame) -> DataFrame:
    """Merge join on ``hash`` in which the rows of every common hash are spread over several tasks."""
    part = F.when(F.col("common"), F.pmod(F.xxhash64("id", "version", "place"), F.lit(_PARTS)).cast("int")).otherwise(0)
    parts = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(_PARTS - 1))).otherwise(F.array(F.lit(0)))
    common = F.broadcast(common)
    rows = rows.join(common, "hash", "left").withColumn("part", part).drop("common")
    listed = listed.join(common, "hash", "left").withColumn("part", F.explode(parts)).drop("common")
    return rows.join(listed.hint("merge"), ["hash", "part"]).drop("part")


def _of_document(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """The documents joined with the array ``places`` of their places."""
    places = places.groupBy("id", "version").agg(F.collect_set("place").alias("places")).toDF("its_id", "its_version", "places")
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("version") == F.col("its_version"))
    return rows.join(places.hint("merge"), same, how).drop("its_id", "its_version")


def _repeats(rows: DataFrame, places: DataFrame, units: Callable[[Column], Column], name: str) -> DataFrame:
    """Those of ``places`` (hash, id, version, place) whose unit, a chunk or pair, stands earlier too.

    Texts are compared only where a hash repeats: a unit is left out if any with its hash differs from it.
    """
    at = F.struct("id", "version", "place")
    counted = places.groupBy("hash").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))
    repeated = staged(counted.filter("first <> last").select("hash", "first", "n"), f"repeated-{name}")
    common = repeated.filter(F.col("n") > places.count() / _COMMON).select("hash", F.lit(True).alias("common"))
    found = staged(_joined(places, repeated.select("hash", "first"), common), f"{name}-places")
    listed = F.filter(units(F.col("text")), lambda _, i: F.array_contains("places", i))
    equal = (
        _of_document(rows.select("id", "version", "text"), found, "inner")
        .select(F.explode(listed).alias("unit")).groupBy(F.xxhash64("unit").alias("hash"))
        .agg((F.min("unit") == F.max("unit")).alias("equal")).filter("equal").select("hash")
    )
    return staged(_joined(found.filter(at != F.col("first")), equal, common).select("id", "version", "place"), f"removed-{name}")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any run of two or more lines that stands earlier, in any document.

    Earlier means a smaller id, or the same document further up.  Repeated chunks are
    found first.  Then every pair of neighbouring lines outside them is looked up, which
    finds short passages and the edges of long ones.  Lines go only if they are equal
    byte by byte to earlier ones; a pair of empty lines is no passage.  All rows and
    columns are kept: a document of which nothing is left has an empty text, a null text
    stays null.  Rows that repeat both id and text count as one document and are edited
    alike; rows without an id come first.

    The lists of repeated and removed places grow with the corpus, so the joins with
    them are always merge joins, never broadcasts.  Only the few hashes that make up
    a set share of all places are broadcast, so that their rows can be spread.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.xxhash64(F.col(text_col)).alias("version"),
    )
    chunks = (
        rows.select("id", "version", F.posexplode(line_chunks(F.col("text"))).alias("place", "unit"))
        .filter(F.contains("unit", F.lit("\n"))).select(F.xxhash64("unit").alias("hash"), "id", "version", "place")
    )
    gone_chunks = _repeats(rows, staged(chunks, "line-chunks"), line_chunks, "chunks").distinct()

    hashes = F.transform(line_pairs(F.col("text")), lambda pair: F.when(pair != "\n", F.xxhash64(pair)))
    pairs = (
        rows.select("id", "version", F.posexplode(F.arrays_zip(hashes.alias("hash"), _pair_chunks(F.col("text")).alias("chunk"))).alias("place", "pair"))
        .select("pair.hash", "id", "version", "place", "pair.chunk")
    )
    pairs = staged(pairs, "line-pairs")
    gone_chunks = gone_chunks.toDF("its_id", "its_version", "its_chunk")
    held = (
        F.col("id").eqNullSafe(F.col("its_id")) & (F.col("version") == F.col("its_version")) & (F.col("chunk") == F.col("its_chunk"))
    )
    # The first of equal chunks stays, so the pairs of the others are not needed to find further repeats.
    others = staged(pairs.join(gone_chunks.hint("merge"), held, "left_anti").filter("hash is not null").drop("chunk"), "other-pairs")
    gone = pairs.join(gone_chunks.hint("merge"), held, "left_semi").select("id", "version", "place").unionByName(
        _repeats(rows, others, line_pairs, "pairs")
    )
    text = F.col("doc").getField(text_col)
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~(F.array_contains("places", i) | F.array_contains("places", i - 1)))
    text = F.when(F.col("places").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return _of_document(rows.drop("text"), gone, "left").select(F.col("doc").withField(f"`{text_col}`", text).alias("doc")).select("doc.*")
