"""Secret scans that read each distinct text once, with a ledger of what was scanned.

Every version of a text is addressed by the hash of its content. The ledger
records which contents were scanned under which version of which rule, with
the findings. A run scans only pairs that are not in it, and joins the findings
back to every path that ever held the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import fresh, read_corpus
from clickpulse.llm.spans import SPAN, count_of, digest, find_spans, of_kinds, ordered
from clickpulse.session import job_dir

LEDGER = f"blob string, rules array<string>, findings array<{SPAN}>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one kind of secret. A change of the pattern needs a new version."""

    kind: str
    version: int
    pattern: str
    trigger: str
    group: int = 0
    least: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def scan(self, text: Column) -> Column:
        keep = (lambda _, value: F.length(value) >= self.least) if self.least else None
        return find_spans(text, self.kind, self.pattern, self.trigger, keep, self.group)


RULES = [
    SecretRule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               r"(?i)(?:password|passwd|secret|token|api_?key)", 2, 8),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{12,}", r"AKIA[A-Z0-9]{12}"),
    SecretRule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{32,}+", r"(?<![0-9a-f])[0-9a-f]{32}"),
    SecretRule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", 1, r"\bgh[pousr]_[A-Za-z0-9]{36,}+", r"\bgh[pousr]_[A-Za-z0-9]{36}"),
]
BASE_KINDS = ["assign", "access", "hex"]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger at ``ledger``; empty if nothing was written there yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(LEDGER).parquet(ledger)
    return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, text: str = "text", out: str = "secrets",
                  rules: list[SecretRule] = RULES) -> DataFrame:
    """``versions`` with the column ``out``: the secrets in each row's text, by start and rule.

    ``versions`` has a row for each path and version; equal texts are scanned
    once, ever. New findings are appended to ``ledger`` before they are read
    back, so a run that fails repeats at most its own scans. A null text counts
    as empty. Findings of outdated rule versions are ignored.
    """
    spark, names = versions.sparkSession, [r.name for r in rules]
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    known = read_ledger(spark, ledger)
    scanned = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
    blobs = versions.select(blob.alias("blob"), F.coalesce(text, F.lit("")).alias("blob_text")).dropDuplicates(["blob"])
    if not known.isEmpty():
        blobs = blobs.join(scanned, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
    else:
        blobs = blobs.withColumn("done", F.array().cast("array<string>"))
    todo = F.array_except(F.array(*map(F.lit, names)), F.col("done"))
    found = [F.when(F.array_contains("rules", r.name), r.scan(F.col("blob_text"))).otherwise(
        F.array().cast(f"array<{SPAN}>")) for r in rules]
    new = blobs.withColumn("rules", todo).where(F.size("rules") > 0)
    new.select("blob", "rules", F.flatten(F.array(*found)).alias("findings")).write.mode("append").parquet(ledger)

    current = {r.kind: r.name for r in rules}
    name_of = F.create_map(*[F.lit(x) for pair in current.items() for x in pair])
    findings = read_ledger(spark, ledger).where(F.size("findings") > 0).select("blob", "rules", F.explode("findings").alias("f"))
    findings = findings.where(F.array_contains("rules", name_of[F.col("f.kind")])).distinct()
    mark, held = fresh(versions, "blob_"), fresh(versions, "found_")
    by_blob = findings.groupBy(F.col("blob").alias(mark)).agg(F.collect_set("f").alias(held))
    spans = ordered(F.coalesce(held, F.array().cast(f"array<{SPAN}>")), list(current))
    return versions.withColumn(mark, blob).join(by_blob, mark, "left").withColumn(out, spans).drop(mark, held)


def document_secrets(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """The secrets in every document: counts, a hash of the basic spans, and all spans.

    Without ``ledger`` the run keeps one of its own under the checkpoint folder.
    """
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, ledger or job_dir(spark, "secret-ledger")).select("doc_id", "secrets")
    spans = F.col("secrets")
    return found.select("doc_id", *[count_of(spans, k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(digest(of_kinds(spans, BASE_KINDS)), 256).alias("base_sha256"), digest(spans).alias("spans"))
