"""Rule-based quality filter, compiled from a threshold table into Spark columns.

Everything is a built-in expression: one scan, no shuffle and no user function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "die", "ein", "ist", "mit", "nicht", "und", "von", "zu",
    "des", "du", "elle", "en", "est", "et", "la", "le", "les", "pour", "que", "une",
    "con", "de", "del", "el", "los", "no", "para", "por", "se", "un", "y",
)

#: (measure, lowest, highest) allowed; None: no bound. Shares are per word or
#: line; one is added to the stop words, so that a short text may have none.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbol_share", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.6),
)

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5


def _measured(documents: DataFrame, text_column: str) -> DataFrame:
    """Words, lines and repeated windows, each computed once per row."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.withColumn("_text", text)
    rows = rows.withColumns({
        "_words": F.array_remove(F.split("_text", SPACE), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    at = lambda i, k: F.get(F.col("_words"), i + k)
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)]))
    rows = rows.withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows))
    # Texts in which a window's hash comes twice get their windows sorted as words.
    spelled = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW),
                          lambda i: F.struct(F.slice("_words", i + 1, WINDOW).alias("words"), i.alias("at")))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(spelled)))
    same = lambda x, i: F.coalesce(F.get(F.col("_sorted"), i)["words"] == x["words"], F.lit(False))
    rows = rows.withColumn("_repeats", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])))
    covered = F.transform("_repeats", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_repeats"), i + 1) - at, F.lit(WINDOW))))
    return rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _passes(thresholds: tuple) -> Column:
    """One condition for the whole threshold table."""
    tests = [F.col(name) >= low for name, low, _ in thresholds if low is not None]
    tests += [F.col(name) <= high for name, _, high in thresholds if high is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def rate_documents(documents: DataFrame, thresholds: tuple = THRESHOLDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every document and decide whether it is kept.

    Words are runs of characters other than ASCII white space. One row per
    document: the id column, n_words, word_chars (code points in words),
    n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in windows of five words that
    occur twice or more in the text), base_failed (fewer than ten words, or more
    than a fifth of them repeated), kept, and the measures of the threshold
    table. A null text counts as empty and fails.
    """
    rows = _measured(documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_source")), "_source")
    stops = F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS)))
    rows = rows.select(
        F.col("_id").alias(id_column),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", stops.alias("_stops"), F.size("_lines").alias("_n_lines"))
    words = F.col("n_words")
    rows = rows.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((words < 10) | (100 * F.col("n_repeat_words") > 20 * words)).alias("base_failed"),
        _share(F.col("word_chars"), words).alias("mean_word_chars"),
        _share(F.col("n_symbols"), words).alias("symbol_share"),
        _share(F.col("_stops") + 1, words).alias("stop_word_share"),
        _share(F.col("n_dup_lines"), F.col("_n_lines")).alias("repeated_line_share"))
    return rows.select(*rows.columns[:7], (~F.col("base_failed") & _passes(thresholds)).alias("kept"), *rows.columns[7:])
