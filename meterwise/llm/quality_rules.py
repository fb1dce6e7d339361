"""Quality rules whose thresholds follow the data of each language and source.

Per text: the share of symbols, of marks (all but letters), of repeated lines and
of words in repeated passages, and the mean word length.  Quantile sketches of
these measures, merged per language and source, say what is usual there; a text far above
that goes.  Junk raises a group's upper values, so the limits are taken from the
lower half of each group, and a source's limit stays near that of its language:
a source made up mostly of junk can't set its own standard.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.columns import SPACE, cut_lineage

SYMBOLS = "#*$%&|<>"
PASSAGE = 8  # words in a window that counts as repeated if the text has it twice

#: Measures and how far above its group's median a value is always usual, however uniform the group is.
#: Most groups have no symbols or repeats, so this alone is their limit there; marks and word lengths vary in all.
MEASURES = {"symbol_share": 0.02, "mark_share": 0.01, "line_share": 0.05, "repeat_share": 0.05, "word_length": 0.5}

#: How far above its group's median a value is still usual, in steps from the lower quartile to the median.
REACH = {"symbol_share": 16.0, "mark_share": 28.0, "line_share": 16.0, "repeat_share": 16.0, "word_length": 16.0}

#: How far a source's limit may be above that of its language.
LEEWAY = {"symbol_share": 0.05, "mark_share": 0.02, "line_share": 0.1, "repeat_share": 0.1, "word_length": 1.0}

#: What marks and repeats are counted in.  In a text of few units one is a large share, so the limit
#: there is higher by ``CHANCE`` standard errors.
UNITS = {"mark_share": "word_chars", "line_share": "n_lines", "repeat_share": f"n_words / {PASSAGE}"}
CHANCE = 4.0

#: Groups with fewer texts take the thresholds of their language.
SMALL_GROUP = 200


def count_words(docs: DataFrame) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    Words end at ASCII white space.  Repeated passages are found by the hashes of
    all windows of eight words: sorted, equal ones are neighbours, and their
    places, back in text order, each add the words not yet covered.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    size = F.size("words")
    starts = F.when(size > PASSAGE, F.sequence(F.lit(0), size - PASSAGE)).otherwise(F.array(F.lit(0)))
    window = lambda at: F.xxhash64(*[F.get("words", at + i) for i in range(PASSAGE)])

    def has_equal_neighbour(entry: Column, at: Column) -> Column:
        neighbours = [F.get("sorted", at + step).getField("window") for step in (-1, 1)]
        return F.coalesce(entry.window == neighbours[0], F.lit(False)) | F.coalesce(
            entry.window == neighbours[1], F.lit(False)
        )

    return (
        docs.select(
            "doc_id",
            "lang",
            "source",
            F.transform(words, lambda word: F.xxhash64(word)).alias("words"),
            F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
            F.length(F.translate(text, SPACE, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            F.length(F.regexp_replace(text, "[\\p{L}\\x20\\x09-\\x0D]+", "")).alias("n_marks"),
        )
        .withColumn("windows", F.transform(starts, window))
        .withColumn("repeating", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")))
        .withColumn(
            "sorted",
            F.sort_array(F.transform("repeating", lambda w, at: F.struct(w.alias("window"), at.alias("at")))),
        )
        .withColumn("places", F.sort_array(F.transform(F.filter("sorted", has_equal_neighbour), lambda e: e.at)))
        .withColumn(
            "covered",
            F.transform(
                "places",
                lambda at, i: F.least(F.lit(PASSAGE), F.coalesce(F.get("places", i + 1) - at, F.lit(PASSAGE))),
            ),
        )
        .select(
            "doc_id",
            "lang",
            "source",
            size.cast("bigint").alias("n_words"),
            "word_chars",
            "n_symbols",
            "n_marks",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.size("lines").alias("n_lines"),
            F.coalesce(F.aggregate("covered", F.lit(0), lambda total, n: total + n), F.lit(0))
            .cast("bigint")
            .alias("n_repeat_words"),
        )
    )


def upper_limit(sketch: Column, margin: float, reach: float) -> Column:
    """The largest value that is usual among those in a sketch."""
    low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.5))
    return middle + F.greatest(reach * (middle - low), F.lit(margin))


def usual_limits(measured: DataFrame) -> DataFrame:
    """The largest usual value of each measure per lang and source, as columns ``max_<measure>``.

    Texts that fail the fixed rules don't count.  One sketch per group and measure is built where the rows are and merged; the
    sketches of a language's sources merge again into the one that small groups use
    and that bounds the limits of the others.
    """
    sketches = cut_lineage(
        measured.where("not base_failed")
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES])
    )
    by_language = sketches.groupBy(F.col("lang").alias("language")).agg(
        *[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MEASURES]
    )
    joined = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("language")))
    limits = []
    for name, margin in MEASURES.items():
        own, common = (upper_limit(F.col(column), margin, REACH[name]) for column in (name, f"all_{name}"))
        bounded = F.when(F.col("n") >= SMALL_GROUP, F.least(own, common + LEEWAY[name])).otherwise(common)
        limits.append(bounded.alias(f"max_{name}"))
    return joined.select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), *limits)


def is_usual(name: str) -> Column:
    """True if a text's measure is within its group's limit, for repeats with room for chance in short texts."""
    limit = F.col(f"max_{name}")
    if name in UNITS:
        share = F.least(limit, F.lit(1.0))
        limit = limit + CHANCE * F.sqrt(share * (1 - share) / F.greatest(F.expr(UNITS[name]), F.lit(1)))
    return F.col(name) <= limit


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Fixed and adaptive quality rules on each row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 20 words, or over 30 % of them in repeated passages) and
    kept (false if that failed or a measure is beyond what is usual for the
    text's language and source).  A NULL text has no words; NULL languages and
    sources are groups of their own; repeated rows each get their row.
    """
    measured = cut_lineage(
        count_words(docs)
        .withColumn("symbol_share", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
        .withColumn("mark_share", F.col("n_marks") / F.greatest("word_chars", F.lit(1)))
        .withColumn("line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
        .withColumn("repeat_share", F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)))
        .withColumn("word_length", F.col("word_chars") / F.greatest("n_words", F.lit(1)))
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    )
    same_group = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))
    judged = measured.join(usual_limits(measured), same_group, "left")
    kept = ~F.col("base_failed")
    for name in MEASURES:
        kept = kept & is_usual(name)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules on every document."""
    return apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
