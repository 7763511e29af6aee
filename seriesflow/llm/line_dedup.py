"""Remove boilerplate lines that many sites share, with Spark SQL functions only.

Every line's spread, the number of distinct sites that it appears on, is
estimated by a HyperLogLog sketch per line hash.  Sketches merge by
aggregation, so a line on a third of all pages costs one small row per task.
Lines whose estimate is too near the threshold to trust are counted exactly.

A text that many sites copy makes all its lines widespread, but these are no
boilerplate.  The widespread lines are therefore counted once more, over the
documents that have a text of their own beside them.  A copy with edits has none:
its edited lines still begin or end like those of the other copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.session import checkpoint_dir

#: Sketches of 2 ** 10 registers have a standard error of about 3 %.  Estimates
#: within four of these of the threshold are replaced by exact counts.
REGISTERS_LOG2, DOUBT = 10, 0.13

#: A document with at most the first share of widespread lines has a text of its
#: own.  Any other has one if at least the second share of it is in lines that
#: neither begin nor end, for some words, like lines of many sites.
SHARED, OWN, WORDS = 0.3, 1 / 3, 4

#: Lines of these alone only set paragraphs apart.
BLANKS = " \t\r\f\v\u00a0"


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(BLANKS)) == ""


def widespread_lines(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """Hashes of the lines that appear on at least ``min_sites`` sites."""
    lines = docs.select(F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.col("site").isNotNull() & ~_is_blank(F.col("line")))
    lines = lines.select(F.xxhash64("site").alias("site"), _key(F.col("line")).alias("line"))
    spread = (
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS_LOG2))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - DOUBT))
        .checkpoint()
    )
    sure = F.col("sites") > min_sites * (1 + DOUBT)
    doubtful = spread.where(~sure).select("line")
    counted = (
        lines.join(doubtful, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    )
    return spread.where(sure).select("line").union(counted.select("line"))


def _with_own_text(docs: DataFrame, row: Column, crowded: DataFrame, widespread: DataFrame, min_sites: int) -> DataFrame:
    """Those ``crowded`` rows, full of widespread lines, that have a text of their own beside them."""
    lines = (
        docs.select(row.alias("row"), F.split("text", "\n").alias("lines"))
        .join(crowded.select("row", "length"), "row")
        .select("row", "length", F.explode("lines").alias("line"))
        .select("row", "length", _key(F.col("line")).alias("line"), F.split(F.trim("line"), " +").alias("words"), F.char_length(F.trim("line")).alias("chars"))
    )
    ends = [F.when(F.size("words") >= WORDS, F.xxhash64(F.slice("words", at, WORDS), F.lit(at))) for at in (1, -WORDS)]
    lines = lines.select("row", "length", "line", "chars", F.array_compact(F.array(*ends)).alias("ends")).distinct()
    common = (
        lines.select("row.site", F.explode("ends").alias("end")).distinct().groupBy("end").count()
        .where(F.col("count") >= min_sites).select("end")
    )
    edited = (
        lines.select("line", F.explode("ends").alias("end")).distinct().join(common, "end", "left_semi").select("line")
    )
    own = lines.join(edited.union(widespread).distinct(), "line", "left_anti")
    return own.groupBy("row", "length").agg(F.sum("chars").alias("own")).where(F.col("own") >= OWN * F.col("length")).select("row")


def drop_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Every document without its boilerplate lines, and ``n_removed_lines``.

    A line counts as boilerplate when at least ``min_sites`` distinct sites have
    it in documents with a text of their own.  It is then removed from all
    documents.  A text that many sites copy, with or without small edits, stays.
    Lines of any length count, except blank ones, and are compared without
    surrounding blanks.  All rows and columns are kept; ``n_chars`` is brought up
    to date where there is one.  A null text stays null, a text that is all
    boilerplate becomes empty, and rows without a site are cleaned but do not
    count as a site.  Repeated rows are cleaned alike.
    """
    checkpoint_dir(docs.sparkSession)
    widespread = widespread_lines(docs, site, min_sites).checkpoint()
    # The id spreads copies of one text; the text's hash tells rows with one id apart.
    row = F.struct(F.col("doc_id"), F.col(site).alias("site"), F.xxhash64("text").alias("text"))
    lines = F.split("text", "\n")
    sized = F.transform(lines, lambda line: F.struct(_key(line).alias("line"), F.char_length(F.trim(line)).alias("chars")))
    found = (
        docs.select(row.alias("row"), F.char_length("text").alias("length"), F.posexplode(sized).alias("place", "at"))
        .select("row", "length", "place", "at.*")
        .join(widespread, "line", "left_semi")
        .groupBy("row", "length")
        .agg(F.collect_set(F.struct("line", "place", "chars")).alias("found"))
        .checkpoint()
    )
    shared = F.aggregate("found.chars", F.lit(0), lambda total, chars: total + chars)
    few = shared <= SHARED * F.col("length")
    voters = found.where(few).union(found.join(_with_own_text(docs, row, found.where(~few), widespread, min_sites), "row", "left_semi").select(found.columns))
    boilerplate = (
        voters.where(F.col("row.site").isNotNull())
        .select("row.site", F.explode("found.line").alias("line"))
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
        .select("line")
        .checkpoint()
    )
    hits = (
        found.select("row", F.explode("found").alias("at"))
        .select("row", "at.line", "at.place")
        .join(boilerplate, "line", "left_semi")
        .groupBy("row")
        .agg(F.collect_set("place").alias("places"))
    )
    matched = docs.withColumn("__row", row).join(
        hits.select(F.col("row").alias("__row"), F.col("places").alias("__places")), "__row", "left"
    )
    stay = F.filter(lines, lambda _, place: ~F.array_contains("__places", place))
    clean = F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    result = matched.withColumn("__clean", clean)
    removed = F.when(F.col("__places").isNull(), 0).otherwise(F.size("__places"))
    columns = {"text": F.col("__clean"), "n_chars": F.char_length("__clean").cast("long")}
    kept = [columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns if c != "n_removed_lines"]
    return result.select(*kept, removed.cast("long").alias("n_removed_lines"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the boilerplate lines that ten or more of their sources share."""
    return drop_widespread_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
