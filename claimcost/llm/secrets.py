"""Secret scanning with a ledger of what has been scanned.

Texts are addressed by the SHA-256 of their content.  The ledger holds, for
every content ("blob") and every version of every rule, the spans found.  A
scan looks only at the pairs of blob and rule version that the ledger lacks,
adds them to it, and joins findings back to every document that has the
content: copies and unchanged versions are never scanned twice, and changing
one rule rescans with that rule only.  All of it is DataFrame functions.

Spans count characters (code points), end exclusive.  Matches of one rule are
leftmost and do not overlap; those whose secret part is too short are dropped
after matching.

Defined results: a NULL text is empty and has no findings; repeated rows get
the same findings; other columns of the input do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcost.llm.scratch import stored, texts


@dataclass(frozen=True)
class Rule:
    """A pattern; group ``group`` of a match must have ``least`` characters. Raise ``version`` on any change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


# A private key from its first line to its last.  Where the last line is missing, the key ends with
# its base64 lines.  Possessive repetition keeps long texts from exhausting the stack.
_KEY_HEADERS = r"(?:\s*+[A-Z][A-Za-z]*+-[A-Za-z-]++: [^\r\n\\]*+)*+"
_KEY_LINES = (r"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{20,}+"
              r"|[ \t]*+(?:\r?\n|\\n)[ \t]*+[A-Za-z0-9+/=]++(?=[ \t]*+(?:[\r\n\\\"']|\z)))*+")
_PRIVATE_KEY = (r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END \1-----"
                rf"|{_KEY_HEADERS}{_KEY_LINES})")

# The first three are the base rules, in the order in which equal starts are listed.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", _PRIVATE_KEY, version=2),
)
BASE_KINDS = ("assign", "access", "hex")
SPAN = "struct<start:int,kind_order:int,kind:string,end:int>"
LEDGER_SCHEMA = f"blob binary, rule string, spans array<{SPAN}>"


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """The spans that one rule finds in a text."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    # What lies between the matches gives their places.
    pairs = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), whole.alias("match"), secret.alias("secret"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(pair["secret"]) >= rule.least, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def addressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``blob``, the SHA-256 of the text."""
    return texts(docs).withColumn("blob", F.unhex(F.sha2("text", 256)))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: the pairs of blob and rule version that ``ledger`` lacks, with their spans."""
    blobs = addressed(docs).select("blob", "text").dropDuplicates(["blob"])
    if ledger is None:
        unseen = F.lit(True)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
    scans = []
    for order, rule in enumerate(rules):
        if ledger is not None:
            unseen = ~F.coalesce(F.array_contains("seen", rule.key), F.lit(False))
        scans.append(F.struct(F.lit(rule.key).alias("rule"),
                              F.when(unseen, spans_of(F.col("text"), rule, order)).alias("spans")))
    return (blobs.select("blob", F.explode(F.array(*scans)).alias("scan")).select("blob", "scan.rule", "scan.spans")
            .filter(F.col("spans").isNotNull()))


def updated_ledger(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` lacks, append it there, and return the whole ledger."""
    spark = docs.sparkSession
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    empty.write.mode("append").parquet(path)
    new = stored(scan_unseen(docs, spark.read.schema(LEDGER_SCHEMA).parquet(path), rules), "new_findings")
    new.write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def findings(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``text`` and ``found``: the sorted spans of all current rules, for every document.

    Two runs at once may have entered the same scan twice; its spans count once.
    """
    current = ledger.filter(F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
    by_blob = current.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("found"))
    return (addressed(docs).join(by_blob, "blob", "left")
            .withColumn("found", F.coalesce("found", F.array().cast(f"array<{SPAN}>"))).drop("blob"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the number of findings of each base rule, their digest and all spans as text.

    Without ``ledger_path`` every distinct text is scanned once.
    """
    ledger = updated_ledger(docs, ledger_path, rules) if ledger_path else stored(scan_unseen(docs, None, rules), "ledger")
    found = findings(docs.select("doc_id", "text"), ledger, rules).drop("text")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def redacted(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every finding replaced by ``<secret>``; ``n_chars`` follows the new text."""
    ledger = updated_ledger(docs, ledger_path, rules) if ledger_path else stored(scan_unseen(docs, None, rules), "ledger")
    current = ledger.filter(F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
    by_blob = current.groupBy(F.col("blob").alias("_blob")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("_found"))
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        # A span that starts inside the one before only extends it.
        kept = F.when(span["start"] >= state["at"], F.concat(
            state["out"], text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit("<secret>")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.coalesce(kept, state["out"]).alias("out"))

    clean = F.aggregate("_found", start, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    joined = docs.join(by_blob, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)) == F.col("_blob"), "left")
    out = joined.withColumn("text", F.when(F.col("_found").isNull(), text).otherwise(clean)).select(docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
