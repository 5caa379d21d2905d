"""Quality rules, perplexity and language labels on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from claimcost.llm import language, perplexity, quality_rules
from tests.llm.texts import documents, frame


def test_counts_match_plain_counting(spark):
    rows = documents()
    found = {r["doc_id"]: r for r in quality_rules.measured(frame(spark, rows)).collect()}
    for doc_id, text in zip(rows["doc_id"], rows["text"]):
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        assert (found[doc_id]["n_words"], found[doc_id]["n_repeat_words"]) == (len(words), len(repeated))


def test_binomial_bound(spark):
    for n, share, error in ((10, 0.1, 0.05), (300, 0.02, 0.05), (2000, 0.01, 0.001)):
        got = spark.range(1).select(quality_rules.allowed_above(F.lit(n), share, F.lit(error))).first()[0]
        tail = lambda k: sum(math.comb(n, i) * share**i * (1 - share)**(n - i) for i in range(k + 1))
        assert (got < 0 or tail(got) <= error) and tail(got + 1) > error


def test_binomial_bound_of_large_strata(spark):
    share, error = 0.004, 0.0025
    for n in (200_000, 3_000_000):
        got = spark.range(1).select(quality_rules.allowed_above(F.lit(n), share, F.lit(error))).first()[0]
        term = lambda k: math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                                  + k * math.log(share) + (n - k) * math.log1p(-share))
        below = math.fsum(map(term, range(got + 1)))
        assert below <= error < below + term(got + 1)


def made(spark, count=900):
    """Two invented languages; every tenth document is full of signs and labelled as bad."""
    draw = random.Random(1)
    syllables = {"aa": ["lo", "mi", "ra", "te", "su"], "bb": ["krz", "oth", "ung", "eck", "wy"]}
    rows = []
    for i in range(count):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(40)]
        if i % 10 == 0:
            words = [w + "#$%" for w in words]
        rows.append((i, " ".join(words), lang, int(i % 10 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_fitted_rules_and_perplexity_separate_good_from_bad(spark):
    docs = made(spark)
    labels = docs.selectExpr("doc_id", "quality", "0 as toxic")
    for judged in (quality_rules.judged_documents(docs, labels, 0.1), perplexity.judged_documents(docs, labels)):
        kept = judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
        assert dict(kept)[0] < 0.05 and dict(kept)[1] > 0.97
    odd = frame(spark, documents())
    assert perplexity.judged_documents(odd, labels.limit(0)).count() == odd.count()
    assert quality_rules.judged_documents(odd.limit(0), labels).count() == 0


def test_perplexity_keeps_clean_documents_of_a_rare_language(spark):
    docs, draw = made(spark), random.Random(2)
    rare = [(10_000 + i, " ".join("".join(draw.choices(["pa", "nok", "ivi", "du"], k=draw.randint(1, 4))) for _ in range(40)),
             "cc", 1) for i in range(30)]
    labels = docs.selectExpr("doc_id", "quality", "0 as toxic").union(spark.createDataFrame([(10_000, 1, 0)], "a long, b int, c int"))
    judged = perplexity.judged_documents(docs.union(spark.createDataFrame(rare, docs.schema)), labels)
    assert judged.filter("lang = 'cc' and kept").count() == 30


def test_language_model_matches_plain_calculation(spark):
    learned, order = [b"the cat sat on the mat that the cat had", b"that hat", "кот и дом".encode(), b"aaaa aaaa"], perplexity.ORDER
    counts = {order: Counter(bytes(padded[i:i + order]) for text in learned for padded in [b" " * (order - 1) + text]
                             for i in range(len(text)))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(longer[1:] for longer in counts[n + 1])

    def chance(sequence):
        if not sequence:
            return 1 / 256
        own = counts[len(sequence)]
        ones = [sum(n == i for n in own.values()) for i in range(1, 5)]
        cut = [0.5, 1, 1.5]
        if all(ones):
            share = ones[0] / (ones[0] + 2 * ones[1])
            estimated = [i - (i + 1) * share * ones[i] / ones[i - 1] for i in (1, 2, 3)]
            cut = estimated if min(estimated) > 0 else cut
        after = {s: n for s, n in own.items() if s[:-1] == sequence[:-1]}
        if not after:
            return chance(sequence[1:])
        left = sum(cut[min(n, 3) - 1] for n in after.values())
        seen = after.get(sequence, 0)
        return (seen - (cut[min(seen, 3) - 1] if seen else 0) + left * chance(sequence[1:])) / sum(after.values())

    number = lambda sequence: int.from_bytes(b"\1" + sequence)
    frame = spark.createDataFrame([(0, number(s), n) for s, n in counts[order].items()], "half int, sequence long, n long")
    model = perplexity.kneser_ney(frame).toPandas().sort_values("sequence")
    wanted = sorted(set(perplexity.sequences("the hat of кит aaaaa zebra".encode()).tolist()))
    got = perplexity.chances(np.array(wanted), *(model[name].to_numpy() for name in ("sequence", "part", "rest")))
    assert np.allclose(got, [max(chance(s.to_bytes(order + 1)[1:]), 1e-12) for s in wanted])


def test_documents_are_judged_without_their_own_counts(spark):
    docs = spark.createDataFrame([(1, "alone " * 50, "en")], "doc_id long, text string, lang string")
    assert abs(perplexity.perplexities(docs, docs.select("doc_id")).first()["perplexity"] - 256) < 1e-6


def test_limits_tighten_gradually(spark):
    draw = random.Random(3)
    rows = [(lang, math.exp(draw.gauss(2, 0.1))) for lang, n in (("a", 3000), ("b", 40), ("c", 1)) for _ in range(n)]
    found = {r["of"]: r["high"] / r["low"] for r in perplexity.limits(spark.createDataFrame(rows, "lang string, perplexity double"), 0.002).collect()}
    assert 1.5 < found["a"] < found["b"] < 3 < math.exp(8) < found["c"]


def test_rows_with_one_id_are_kept_or_rejected_by_their_own_text(spark):
    docs = frame(spark, documents()).filter("length(text) > 300").limit(1)
    bad = docs.withColumn("text", F.lit("too short"))
    kept = quality_rules.kept_documents(docs.unionByName(bad), made(spark, 10).limit(0)).collect()
    assert kept == docs.collect()


def test_many_languages_and_signs_that_are_no_letters(spark):
    draw = random.Random(6)
    names = [f"l{i:03}" for i in range(200)]
    rows = [(i * 200 + k, " ".join(f"{name}{draw.choice('xyz')}" for _ in range(20)), name) for i in range(3) for k, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.trained(docs)
    assert language.labelled(docs, model).join(docs, "doc_id").filter("lang_pred = lang").count() > 590
    signs = spark.createDataFrame([(1, "½ ² ③"), (2, "½ l007x")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.labelled(signs, model).collect()} == {1: "und", 2: "l007"}


def test_training_limit_holds_for_each_language(spark):
    docs = made(spark, 400).filter("lang = 'aa' or doc_id < 20")
    assert language.trained(docs, max_training_documents=30)[0] == ["aa", "bb"]


def test_language_labels(spark):
    docs = made(spark)
    out = language.predictions(docs).join(docs, "doc_id").filter("held_out").toPandas()
    assert (out["lang_pred"] == out["lang"]).mean() > 0.99
    model = language.trained(docs)
    first, second = (docs.filter(f"lang = '{x}' and quality = 1").first()["text"] for x in ("aa", "bb"))
    mixed = spark.createDataFrame([(1, first + " " + second), (2, None), (3, "12 34"), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.labelled(mixed, model).collect()}
    assert got[1]["spans"] == "aa:0:40,bb:40:80"
    assert {got[i]["lang_pred"] for i in (2, 3, 4)} == {"und"}
    assert {r["lang_pred"] for r in language.labelled(mixed, language.trained(docs.limit(0))).collect()} == {"und"}
