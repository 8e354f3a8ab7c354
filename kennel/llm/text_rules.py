"""Keep documents whose letters and common words are spread as in their language.

Running prose of one language uses capitals, digits, signs and its commonest
words in steady proportions; menus, shouted text, code and word salad do not.
Each document's two histograms (character classes, common words) are compared
with its language's by the Jensen-Shannon distance, which is 0 for equal and 1
for disjoint histograms. Short documents have noisy histograms, so a histogram
is only judged from a least length on.

A language's reference is the median share of each bin over all its documents
that are long enough, so junk in the corpus hardly moves it. All work is
built-in column functions: one pass measures the texts, a second compares the
small measured rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm.corpus import BLANKS, read_documents, saved, words

SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
# The largest distance from the language's histogram, and the least characters and words to judge it by.
CLASS_DISTANCE, LEAST_CHARS = 0.19, 200
WORD_DISTANCE, LEAST_COMMON = 0.40, 100

# Character classes counted by pattern; all other characters of words form one more class.
CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:'\"()\-]", r"[!?]", SYMBOLS)

# Very common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for",
    "der", "die", "und", "den", "von", "zu", "das", "mit",
    "le", "les", "des", "et", "une", "du", "pour", "que",
    "el", "los", "las", "y", "por", "con", "una", "su",
)


def window_hashes(found: Column) -> Column:
    """A hash of every three-word window, in order; NULL if there is none."""
    last = F.size(found) - 3
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        F.get(found, i), F.get(found, i + 1), F.get(found, i + 2))))


def windows_by_hash(hashes: Column) -> Column:
    """Hash and place of every window, equal ones side by side; NULL if no window is repeated."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text but with the counts that the rules judge; NULL counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in repeated three-word windows), ``class_counts``
    and ``word_counts`` (the two histograms). Columns of ``docs`` with these
    names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    # Each step hands on only what later ones need, so long texts are copied once.
    df = docs.withColumns({
        "word_chars": F.length(F.translate(whole, BLANKS, "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "__classes": F.array(*(F.regexp_count(whole, F.lit(c)) for c in CLASSES)),
        "__words": words(F.col(text)),
    }).drop(text)
    df = df.withColumns({
        "n_words": F.size("__words").cast("long"),
        "__common": F.filter("__words", lambda x: x.isin(*COMMON_WORDS)),
        "__hashes": window_hashes(F.col("__words")),
    }).drop("__words")
    df = df.withColumn("__windows", windows_by_hash(F.col("__hashes"))).drop("__hashes")
    w = F.col("__windows")
    same = lambda x, i, step: F.coalesce(F.get(w, i + step)["h"] == x["h"], F.lit(False))
    df = df.withColumn("__starts", F.sort_array(F.transform(
        F.filter(w, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["i"]))).drop("__windows")
    starts = F.col("__starts")
    # Each repeated window adds its three words, less those that the next one shares.
    covered = F.aggregate(
        F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))),
        F.lit(0), lambda a, b: a + b)
    in_classes = reduce(Column.__add__, (F.get("__classes", F.lit(i)) for i in range(len(CLASSES))))
    found = F.col("__common")
    return df.withColumns({
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_symbols": F.get("__classes", F.lit(len(CLASSES) - 1)).cast("long"),
        "class_counts": F.concat("__classes", F.array(
            F.greatest(F.col("word_chars") - in_classes, F.lit(0)).cast("int"))),
        "word_counts": F.concat(
            F.array(*(F.size(found) - F.size(F.array_remove(found, c)) for c in COMMON_WORDS)),
            F.array((F.col("n_words") - F.size(found)).cast("int"))),
    }).drop("__starts", "__classes", "__common")


def language_reference(measured: DataFrame, lang: str, counts: str) -> DataFrame:
    """(lang, reference): each language's median shares in bin order, scaled to add up to 1."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    shares = F.transform(counts, lambda c: c / total)
    medians = (measured.where(F.col("n_words") >= LEAST_WORDS).select(lang, F.posexplode(shares).alias("bin", "share"))
               .groupBy(lang, "bin").agg(F.percentile_approx("share", 0.5, 1000).alias("share")))
    return medians.groupBy(lang).agg(
        F.sort_array(F.collect_list(F.struct("bin", "share"))).alias("bins"), F.sum("share").alias("all")).select(
        F.col(lang).alias("__lang"), F.transform("bins", lambda b: b["share"] / F.col("all")).alias(f"__{counts}"))


def divergence(counts: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance, 0 to 1, of a histogram from shares; 0 for an empty histogram."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(counts, reference, lambda c, q: part(c / total, q) + part(q, c / total))
    return F.when(total > 0, F.sqrt(F.greatest(
        F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))).otherwise(0.0)


def judge(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """``measured`` rows with their distances and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of
    them in repeated windows. Documents without a language form one of their own.
    """
    for counts in ("class_counts", "word_counts"):
        reference = language_reference(measured, lang, counts)
        measured = measured.join(reference, F.col(lang).eqNullSafe(F.col("__lang")), "left").drop("__lang")
    measured = measured.withColumns({
        "class_distance": divergence(F.col("class_counts"), F.col("__class_counts")),
        "word_distance": divergence(F.col("word_counts"), F.col("__word_counts")),
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    }).drop("__class_counts", "__word_counts")
    odd = (((F.col("word_chars") >= LEAST_CHARS) & (F.col("class_distance") > CLASS_DISTANCE))
           | ((F.col("n_words") >= LEAST_COMMON) & (F.col("word_distance") > WORD_DISTANCE)))
    return measured.withColumn("kept", ~F.col("base_failed") & ~odd)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, its two distances and whether the rules keep it."""
    docs = read_documents(spark, root, "doc_id", "text", "lang")
    measured = saved(measure(docs), "text-rules")
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance")
