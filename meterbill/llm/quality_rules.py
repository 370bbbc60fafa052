"""Quality rules whose thresholds come from the corpus itself.

Fixed rules reject documents that are too short or mostly repeat themselves.
Every other limit adapts: quantile sketches of each measure are built per
language and source, merged per language and over everything, and a document
fails when it lies far outside the middle half of its own group.  Small groups
use the merged sketch above them.  All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared_store import stored

LEAST_WORDS = 20
WINDOW = 8
MOST_REPEATED = 30  # percent of the words
SKETCH_SIZE = 200
LEAST_GROUP = 100
FENCE = 3.0
BLANKS = " \t\n\x0b\f\r"
# Measure: least distance from the middle half that counts as far.
MEASURES = {"symbol_rate": 0.05, "duplicate_line_rate": 0.03, "repeat_rate": 0.3, "stutter_rate": 0.2, "mean_word_length": 3.0}


def _bound(value: Column, body) -> Column:
    """body(value) with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that the text holds twice or more."""
    hashes = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))

    def covered(sorted_windows: Column) -> Column:
        """From windows sorted by hash: the places of equal ones, in order, and the words they cover."""
        twice = F.filter(F.transform(sorted_windows, lambda w, i: F.when(
            (F.get(sorted_windows, i - 1)["h"] == w["h"]) | (F.get(sorted_windows, i + 1)["h"] == w["h"]), w["at"])),
            lambda at: at.isNotNull())
        return _bound(F.array_sort(twice), lambda places: F.aggregate(
            F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return F.coalesce(_bound(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        _bound(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), covered))), F.lit(0))


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts that the rules use; a null text counts as empty.

    n_words: runs between ASCII white space.  word_chars: code points in words.
    n_symbols: characters of ``#*$%&|<>``.  n_dup_lines: lines with a word that
    equal an earlier line.  n_repeat_words: words in eight-word windows that
    occur twice or more, the first included.  n_stutters: words equal to the one
    before.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(BLANKS))) > 0)

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_stutters"),
                        _repeated_words(w).cast("long").alias("n_repeat_words"))

    measured = documents.withColumn("__w", _bound(words, counts)).withColumns({
        "n_words": F.col("__w.n_words"), "word_chars": F.col("__w.word_chars"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("__w.n_repeat_words"), "n_stutters": F.col("__w.n_stutters"),
    })
    return measured.drop("__w")


def _rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbol_rate": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "duplicate_line_rate": F.col("n_dup_lines") / words,
            "repeat_rate": F.col("n_repeat_words") / words, "stutter_rate": F.col("n_stutters") / words, "mean_word_length": F.col("word_chars") / words}


def thresholds(measured: DataFrame) -> DataFrame:
    """lang, source and, for each measure, the lowest and highest value that passes.

    Sketches are merged upwards: a language and source with fewer than
    LEAST_GROUP documents takes its language's limits, and a language with
    fewer takes those of the whole corpus.
    """
    rates = _rates()
    groups = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r.cast("double"), SKETCH_SIZE).alias(k) for k, r in rates.items()))
    groups = stored(groups, "quality-sketches")

    def merged(*by: str) -> DataFrame:
        return groups.groupBy(*by).agg(F.sum("n").alias("n_above"), *(F.kll_merge_agg_double(k).alias(f"{k}_above") for k in rates))

    def chosen(frame: DataFrame) -> DataFrame:
        few = F.col("n") < LEAST_GROUP
        return frame.select("lang", "source", F.when(few, F.col("n_above")).otherwise(F.col("n")).alias("n"),
                            *(F.when(few, F.col(f"{k}_above")).otherwise(F.col(k)).alias(k) for k in rates))

    above = merged("lang").withColumnRenamed("lang", "above_lang")
    by_language = chosen(groups.join(above, groups.lang.eqNullSafe(above.above_lang), "left"))
    final = chosen(by_language.join(merged().withColumn("one", F.lit(1)), F.lit(1) == F.col("one"), "left"))

    def limits(name: str, slack: float) -> list[Column]:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(FENCE * (high - low), F.lit(slack))
        return [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]

    return final.select("lang", "source", *(c for k, slack in MEASURES.items() for c in limits(k, slack)))


def judge(documents: DataFrame) -> DataFrame:
    """``documents`` with their counts, base_failed and kept.

    base_failed: fewer than 20 words, or over 30 percent of the words repeated.
    kept: the fixed rules pass and every measure lies within the limits of the
    document's language and source (null is a group of its own).  All rows and
    other columns stay; columns named like the results are replaced.
    """
    measured = stored(measure(documents).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))),
        "quality-measures")
    # One row per language and source: written, its size is known, and a small one is broadcast instead of shuffling the texts.
    limits = stored(thresholds(measured), "quality-limits").withColumnsRenamed({"lang": "__lang", "source": "__source"})
    within = F.lit(True)
    for name, rate in _rates().items():
        within = within & rate.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    joined = measured.join(limits, measured.lang.eqNullSafe(F.col("__lang")) & measured.source.eqNullSafe(F.col("__source")), "left")
    return joined.select(*(measured[c] for c in measured.columns if c != "kept"),
                         (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
