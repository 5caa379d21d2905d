"""Quality rules whose cutoffs are fitted to labelled documents at a bounded risk.

Every document gets a few counts (words, symbols, repeated lines and word
windows).  Two fixed rules reject very short and very repetitive documents.
Further rules compare a rate, in thousandths, with a cutoff of the document's
stratum (its language).  A cutoff is an order statistic of the good labelled
documents of the stratum: the exact binomial distribution tells how many of
them may lie above it so that, with the wanted confidence, at most the
wanted share of all good documents does.  The error probability is divided
by the number of strata and rules (Bonferroni), and the share by the number
of rules, so the guarantees hold for all of them together.

Everything is built from DataFrame functions; labelled documents are reduced
to counts per rate before they meet, so no stratum is gathered in one task.

Defined results: a NULL or blank text has zero words and is rejected; a NULL
language is a stratum of its own; a stratum with too few good labels to
prove any cutoff rejects by the fixed rules only; repeated rows are judged
alike; other columns of the input do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcost.llm.scratch import stored

SPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Rates in thousandths; a document is rejected above the cutoff of its stratum.
RATES = ("symbol_rate", "capital_rate", "exclamation_rate", "duplicate_line_rate", "echo_rate")


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, the fixed rules' verdict and the rates."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("stratum"),
        F.filter(F.split(text, SPACE + "+"), lambda word: word != "").alias("words"), lines.alias("lines"),
        _count_of(text, r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        F.xxhash64(text).alias("text_hash"), _count_of(text, r"\p{Lu}+").alias("n_capitals"), _count_of(text, "!+").alias("n_exclamations"))
    # Hashes of all windows of five words; NULL where the text is shorter.
    n = F.size("words")
    windows = F.when(n >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), n - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))))
    hashed = split.select(
        "doc_id", "stratum", "text_hash", "n_symbols", "n_capitals", "n_exclamations", n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: a == b),
                        lambda same: same)).alias("n_echoes"),
        windows.alias("windows"))
    # Only texts in which a window repeats need the places of the repeats:
    # sorted by hash, equal windows are neighbours.
    placed = hashed.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    neighbours = F.zip_with("placed", F.slice("placed", F.lit(2), F.size("placed")), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    starts = placed.withColumn("starts", F.array_sort(F.array_distinct(F.flatten(neighbours)))).drop("placed")
    steps = F.zip_with("starts", F.slice("starts", F.lit(2), F.size("starts")),
                       lambda a, b: F.least(F.lit(WINDOW_WORDS), b - a))
    repeated = F.coalesce(F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0)).cast("long")
    counted = starts.withColumn("n_repeat_words", repeated).drop("starts")

    def rate(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.floor(1000 * F.col(part) / F.col(whole))).otherwise(0).cast("int")

    return counted.select(
        "doc_id", "stratum", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
         ).alias("base_failed"),
        rate("n_symbols", "word_chars").alias("symbol_rate"), rate("n_capitals", "word_chars").alias("capital_rate"),
        rate("n_exclamations", "word_chars").alias("exclamation_rate"),
        rate("n_dup_lines", "n_lines").alias("duplicate_line_rate"), rate("n_echoes", "n_words").alias("echo_rate"))


def allowed_above(n: Column, share: float, error: Column) -> Column:
    """How many of ``n`` good documents may lie above a cutoff, or -1 for none.

    The largest k with P(Binomial(n, share) <= k) <= error.  Terms are taken
    relative to the first one within twelve deviations of the mean, so that no
    ``n`` is too large for them; those further away add less than 1e-30.
    """
    odds, deviation = share / (1 - share), F.sqrt(n * share * (1 - share))
    first = F.greatest(F.lit(0), F.floor(n * share - 12 * deviation)).cast("long")
    last = F.least(n, F.ceil(n * share + 12 * deviation + 50)).cast("long")
    places = F.sequence(first, last)

    def after(term: Column, i: Column) -> Column:
        return term * (n - i) / (i + 1) * odds

    total = F.aggregate(places, F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")), lambda state, i: F.struct(
        after(state["term"], i).alias("term"), (state["total"] + state["term"]).alias("total")), lambda state: state["total"])
    start = F.struct(F.lit(1.0).alias("term"), (error * total).alias("room"), (first - 1).alias("k"))

    def step(state: Column, i: Column) -> Column:
        room = state["room"] - state["term"]
        return F.struct(after(state["term"], i).alias("term"), room.alias("room"),
                        F.when(room >= 0, i).otherwise(state["k"]).alias("k"))

    return F.aggregate(places, start, step, lambda state: state["k"].cast("int"))


def fitted_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float, error: float) -> DataFrame:
    """``stratum``, ``rule``, ``cutoff``: rates above the cutoff are rejected.

    The strictest cutoff that the bound allows is relaxed to just below the
    lowest bad document above it, which rejects the same bad documents and
    fewer good ones.  No row is returned where nothing can be proved or where
    the rule would reject as many good documents as bad ones.
    """
    judged = (labels.filter(F.col("quality").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.min("quality").alias("quality")))
    rates = (measures.filter(~F.col("base_failed")).join(judged, "doc_id")
             .select("stratum", "quality", F.explode(F.create_map(*[
                 part for name in RATES for part in (F.lit(name), F.col(name))])).alias("rule", "rate"))
             .groupBy("stratum", "rule", "rate")
             .agg(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                  F.sum(F.when(F.col("quality") == 0, 1).otherwise(0)).alias("bad")))
    # At most 1000 or so rates per stratum and rule are left from here on.
    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("rate")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (rates.withColumn("n_good", F.sum("good").over(group))
              .withColumn("good_above", F.coalesce(F.sum("good").over(above), F.lit(0))))
    strata = ranked.select("stratum").distinct().agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("n_strata"))
    bounded = ranked.join(F.broadcast(strata), F.lit(True)).withColumn("allowed", allowed_above(
        F.col("n_good"), max_false_rejection / len(RATES), error / len(RATES) / F.col("n_strata")))
    strictest = F.min(F.when(F.col("good_above") <= F.col("allowed"), F.col("rate"))).over(group)
    return (bounded.withColumn("strictest", strictest)
            .withColumn("lowest_bad", F.min(F.when((F.col("rate") > F.col("strictest")) & (F.col("bad") > 0),
                                                   F.col("rate"))).over(group))
            .filter(F.col("rate") >= F.col("lowest_bad")).groupBy("stratum", "rule")
            .agg((F.min("lowest_bad") - 1).alias("cutoff"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
            .filter(F.col("bad") > F.col("good")).select("stratum", "rule", "cutoff"))


def judged_documents(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02,
                     error: float = 0.05) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    docs: doc_id, text, lang.  labels: doc_id, quality (1 good, 0 bad).
    With probability ``1 - error``, the fitted rules reject at most
    ``max_false_rejection`` of the good documents of every language.
    """
    measures = stored(measured(docs), "quality_measures")
    cutoffs = fitted_cutoffs(measures, labels, max_false_rejection, error)
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("cut_stratum")).agg(*[
        F.min(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"{name}_cutoff") for name in RATES])
    # One row per language.
    verdict = measures.join(by_stratum, F.col("stratum").eqNullSafe(F.col("cut_stratum")), "left")
    fails = F.lit(False)
    for name in RATES:
        fails = fails | F.coalesce(F.col(name) > F.col(f"{name}_cutoff"), F.lit(False))
    return verdict.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", (~F.col("base_failed") & ~fails).alias("kept"), "stratum", "text_hash")


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that :func:`judged_documents` keeps, with all their columns; rows that share an id are judged one by one."""
    rejected = judged_documents(docs, labels).filter("not kept").select(
        F.col("doc_id").alias("_id"), F.col("stratum").alias("_lang"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(rejected.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("lang").eqNullSafe(F.col("_lang"))
                     & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash")), "left_anti").select(docs.columns)
