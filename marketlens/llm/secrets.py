"""Secret scans of versioned texts with an incremental ledger of blobs.

Texts are addressed by their content: all paths and versions with the same text share one blob.
The ledger, a Parquet table that is only appended to, holds which versions of which rules have
scanned which blobs, and what they found. A run scans only the pairs of blob and rule version
that the ledger lacks, adds them, and joins the findings back to all paths. A second run over the
same texts scans nothing, and a new version of one rule scans all blobs with that rule alone.

All of it is built from Spark's own functions. A rule's matches come from the text itself; where
they start follows from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import job_folder

MASK = "<secret>"


@dataclass(frozen=True)
class Rule:
    """A pattern in Java's syntax. ``hint``: text that every match holds, to skip others fast.

    Matches whose group ``group`` has fewer than ``least`` characters are dropped after matching.
    """

    kind: str
    pattern: str
    version: int = 1
    hint: str = ""
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: What may stand between the lines of a key: white space, escaped line ends, quotes, line marks.
_BREAK = r"""(?:[\s"'+/,>#*|]|-(?!-)|\\+[nrt])*+"""
#: A private key from its heading to its END line. Where that is missing, as in a text that was cut
#: off, the key ends with its base64 lines, of which only the last may be short. The quantifiers
#: are possessive, so long keys need neither backtracking nor a deep stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:"
    r"(?:(?!-----)[\s\S])*+-{5,}+END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----|"
    rf"(?:{_BREAK}(?:(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+|[A-Za-z0-9+/=]{{16,}}+))*+"
    rf"""(?:{_BREAK}[A-Za-z0-9+/]++(?:=++|(?=\x20*+(?:[\r\n"'\\]|$))))?+)""")

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, version=3, hint="PRIVATE KEY"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", hint="eyJ"),
    Rule("service_token", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}|"
         r"xox[abeprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|[rs]k_live_[A-Za-z0-9]{20,})"),
    Rule("login_url", r"\b[a-z][a-z0-9+.-]{1,15}://[^\s:/@]{1,64}:[^\s:/@]{3,128}@", hint="://"),
)
#: The rules whose findings every scan reports under their own names.
BASE_KINDS = ("assign", "access", "hex")

SPAN = "struct<start: int, kind_no: int, kind: string, end: int>"
LEDGER = {"blob": "string", "rules": "array<string>", "spans": f"array<{SPAN}>"}
LEDGER_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in LEDGER.items())


def blob_of(text: str = "text") -> Column:
    """The address of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _matches(rule: Rule) -> Column:
    """The matched texts of ``rule`` in blobs that its version has not scanned yet."""
    fresh = ~F.array_contains("seen", rule.name)
    if rule.hint:
        fresh &= F.contains("text", F.lit(rule.hint))
    return F.when(fresh, F.regexp_extract_all("text", F.lit(rule.pattern), 0)).otherwise(
        F.array().cast("array<string>"))


def _spans(number: int, rule: Rule) -> Column:
    """The spans of a rule's matches, in characters, the end exclusive."""
    matches = f"m{number}"
    checked = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    rows = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(checked, F.length).alias("checked"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, row: Column) -> Column:
        begin = state["at"] + row["gap"]
        end = begin + F.coalesce(row["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind_no"),
                        F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            row["checked"] >= rule.least, F.concat(state["spans"], F.array(span))
        ).otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(matches) > 0, F.aggregate(rows, start, add, lambda s: s["spans"])
                  ).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger at path ``ledger`` up to date with the texts of ``docs``, and return it.

    Returns (blob, spans) for the blobs with findings of these rule versions, spans by start and
    then by the rules' order. The ledger is created where there is none. If a run breaks off, the
    ledger stays as it was, and the next run scans the same pairs.
    """
    spark = docs.sparkSession
    spark.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in LEDGER.items())
                          ).write.mode("append").parquet(ledger)
    names = [rule.name for rule in rules]
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    blobs = docs.select(blob_of().alias("blob"), F.coalesce("text", F.lit("")).alias("text")
                        ).dropDuplicates(["blob"])
    unseen = blobs.join(seen, "blob", "left").withColumn(
        "seen", F.coalesce("seen", F.array().cast("array<string>"))).where(
        F.size(F.array_except(F.array(*map(F.lit, names)), "seen")) > 0)
    matched = unseen.select("*", *(_matches(r).alias(f"m{i}") for i, r in enumerate(rules)))
    found = matched.select(
        "blob", F.array_except(F.array(*map(F.lit, names)), "seen").alias("rules"),
        F.array_sort(F.concat(*(_spans(i, r) for i, r in enumerate(rules)))).alias("spans"))
    found.write.mode("append").parquet(ledger)

    number = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)))
    kinds = F.transform(F.array_intersect("rules", F.array(*map(F.lit, names))),
                        lambda name: F.substring_index(name, "@", 1))
    own = F.transform(F.filter("spans", lambda s: F.array_contains(kinds, s["kind"])), lambda s: F.struct(
        s["start"].alias("start"), F.element_at(number, s["kind"]).alias("kind_no"),
        s["kind"].alias("kind"), s["end"].alias("end")))
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.size("spans") > 0)
    return known.select("blob", own.alias("own")).where(F.size("own") > 0).groupBy("blob").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("own")))).alias("spans"))


def span_list(spans: Column) -> Column:
    """``spans`` as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping ``spans`` replaced by ``MASK``."""
    def add(state: Column, span: Column) -> Column:
        kept = text.substr(state["at"] + 1, span["start"] - state["at"])
        apart = (span["start"] >= state["at"]) & ((span["start"] > state["at"]) | (state["at"] == 0))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            apart, F.concat(state["out"], kept, F.lit(MASK))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, add,
                       lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))


def without_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """The rows of ``docs`` with all their columns and with the secrets in ``text`` masked.

    A column ``n_chars`` is brought in line with the new text.
    """
    names = docs.columns
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in names)).alias("row"),
                       blob_of().alias("blob"))
    joined = rows.join(scan(docs, ledger), "blob", "left")
    cleaned = joined.select("row", F.col("spans").isNotNull().alias("changed"), F.when(
        F.col("spans").isNotNull(), masked(F.col("row.text"), F.col("spans"))
    ).otherwise(F.col("row.text")).alias("clean"))
    values = {name: F.col("row").getField(name) for name in names} | {"text": F.col("clean")}
    if "n_chars" in names:
        values["n_chars"] = F.when(F.col("changed"), F.length("clean").cast(
            docs.schema["n_chars"].dataType)).otherwise(values["n_chars"])
    return cleaned.select(*(value.alias(name) for name, value in values.items()))


def shared_ledger(spark: SparkSession) -> str:
    """The ledger that all jobs of a cluster share. It holds digests and places, but no texts."""
    return f"{job_folder(spark, 'secrets')}/ledger"


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: how many of each base kind, and where all of them stand.

    Texts that any earlier run has scanned aren't scanned again.
    """
    docs = read(spark, data_dir, "documents")
    found = scan(docs, shared_ledger(spark))
    spans = F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return docs.select("doc_id", blob_of().alias("blob")).join(found, "blob", "left").select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(spans).alias("spans"))
