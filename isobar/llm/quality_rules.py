"""Quality rules from distribution divergence, in SQL expressions only.

A document's histogram of character classes and of its language's most common
words is compared with the mean histogram of that language over the whole corpus,
by Jensen-Shannon distance. Texts below a minimum length are too short to judge
that way and only face the plain rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.jobs import stored

SPACE = r"[\x20\x09-\x0D]+"
#: Frequent function words of each language, the bins of the word histogram.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los"),
}
#: Characters that leave a text when all others are removed, one class each. Symbols, spaces and bytes beyond ASCII are counted apart.
CLASSES = {"capitals": "[^A-Z]+", "digits": "[^0-9]+"}


def _features(docs: DataFrame) -> DataFrame:
    words = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", SPACE), ""))
    common = F.create_map(*[x for lang, ws in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, ws)))])
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    counted = words.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), F.length("text").alias("n_chars"),
        (F.octet_length("text") - F.length("text")).alias("wide"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        *[F.length(F.regexp_replace("text", others, "")).alias(name) for name, others in CLASSES.items()],
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.filter("words", lambda w: w.isin(every)).alias("short"),
        F.coalesce(common[F.col("lang")], F.array().cast("array<string>")).alias("common"),
        F.expr("transform(if(size(words) > 2, sequence(0, size(words) - 3), array()), i -> "
               "xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)))").alias("hashes"))
    # most texts repeat no window; only the others are sorted
    sorted_windows = counted.withColumn("windows", F.expr(
        "if(size(array_distinct(hashes)) = size(hashes), array(), "
        "sort_array(transform(hashes, (h, i) -> struct(h as h, i as i))))"))
    repeats = sorted_windows.withColumn("repeated", F.expr(
        "sort_array(transform(filter(windows, (x, j) -> x.h <=> get(windows, j - 1).h or x.h <=> get(windows, j + 1).h), x -> x.i))"))
    return repeats.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(transform(repeated, (p, j) -> least(3, coalesce(get(repeated, j + 1) - p, 3))), 0L, (a, x) -> a + x)")
        .alias("n_repeat_words"),
        F.array(*[F.col(c).cast("double") for c in ("n_symbols", "wide", *CLASSES)],
                (F.col("n_chars") - F.col("word_chars")).cast("double")).alias("classes"),
        # bound to a lambda variable, the list of common words is made once and not for each bin
        F.expr("get(transform(array(short), s -> transform(common, w -> double(size(filter(s, x -> x = w))))), 0)")
        .alias("commons"), "n_chars")


def _shares(counts: str, total: str) -> Column:
    """Shares of the counted bins, and of everything else as the last bin."""
    return F.expr(f"transform(concat({counts}, array(greatest({total} - aggregate({counts}, 0D, (a, x) -> a + x), 0D))), "
                  f"x -> x / greatest({total}, 1))")


def _distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of equal length."""
    part = "if({0} > 0, {0} * log2(2 * {0} / (x + y)), 0D)"
    return F.expr(f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (x, y) -> "
                  f"({part.format('x')} + {part.format('y')}) / 2), 0D, (a, x) -> a + x)))")


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_class_distance: float = 0.25,
                     max_word_distance: float = 0.24) -> DataFrame:
    """Counts and a verdict for every row of ``docs`` (doc_id, text, lang).

    Words are cut at ASCII white space. base_failed: fewer than ``min_words`` words, or more than half of
    them in repeated three-word windows. kept: not base_failed, and neither histogram is further from that
    of the language than allowed. Null texts count as empty. Documents of an unknown or null language form
    a language of their own, without common words. Repeated rows are judged alike; other columns are ignored.
    """
    found = stored(_features(docs), "quality-features").select(
        "*", _shares("classes", "n_chars").alias("class_shares"), _shares("commons", "n_words").alias("word_shares"),
        (F.expr(f"n_words < {min_words} or 100 * n_repeat_words > 50 * n_words")).alias("base_failed"))

    def mean(column: str, bins: int) -> Column:
        return F.array(*[F.coalesce(F.avg(F.get(column, F.lit(i))), F.lit(0.0)) for i in range(bins)])

    bins = 1 + max(map(len, COMMON_WORDS.values()))
    references = found.where("not base_failed").groupBy("lang").agg(
        mean("class_shares", len(CLASSES) + 4).alias("class_mean"), mean("word_shares", bins).alias("word_mean"))
    judged = found.join(references, found["lang"].eqNullSafe(references["lang"]), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        _distance("class_shares", "class_mean").alias("class_distance"),
        _distance("word_shares", "slice(word_mean, 1, size(word_shares))").alias("word_distance"))
    near = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    return judged.withColumn("kept", ~F.col("base_failed") & near)
