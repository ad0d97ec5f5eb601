"""Find credentials in versioned texts, scanning every distinct text once per rule set.

Each text is addressed by its SHA-256.  A ledger table records what a rule version found
in a blob; only blobs without an entry for the present version are scanned, and findings are
joined back to every row that holds the blob.  A later run over mostly known texts
therefore scans little, and changed rules scan all texts again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.fs import exists
from tripkit.llm.tables import stored

#: Kind, pattern and least length of the pattern's last group (or whole match), in order of report.
RULES = (
    ("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]+", 18),
    ("hex", r"[0-9a-f]+", 16),
    ("github", r"gh[pousr]_[A-Za-z0-9]+", 36),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    ("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 20),
)
KINDS = tuple(kind for kind, _, _ in RULES)
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
#: Texts that have none of a rule's words can't match it (compared in lower case).
_NEEDED = {"assign": ("passw", "secret", "token", "api"), "access": ("akia",), "github": ("gh",), "slack": ("xox",), "jwt": ("eyj",), "pem": ("-----begin",)}
_COMPILED = [(kind, re.compile(pattern), least, _NEEDED.get(kind)) for kind, pattern, least in RULES]
#: Sixteen hex digits in a row cover a multiple of sixteen; used to skip texts without any.
_LONG_HEX = re.compile(r"[0-9a-f]{16}")
SPANS = "array<struct<start: long, kind: string, end: long>>"


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every match, in code points, by start and order of rules.
    Matches of one kind don't overlap; those below the least length are dropped."""
    found, lower = [], text.lower()
    for order, (kind, pattern, least, needed) in enumerate(_COMPILED):
        if (needed and not any(word in lower for word in needed)) or (kind == "hex" and not _LONG_HEX.search(text)):
            continue
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= least:
                found.append((match.start(), order, match.end()))
    return [(start, KINDS[order], end) for start, order, end in sorted(found)]


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[SECRET]") -> str:
    """``text`` with each span, or run of overlapping ones, replaced by ``mark``."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [[{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(text)] for text in batch["text"]]
        yield pd.DataFrame({"blob": batch["blob"], "spans": spans})


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256))


def scan_secrets(versions: DataFrame, ledger_path: str) -> DataFrame:
    """``doc_id, blob, spans`` for every row of ``versions`` (``doc_id`` and ``text`` are read).

    New findings are appended to the ledger at ``ledger_path``, which is made if missing.
    A null text counts as empty; equal texts share one scan and get equal spans.  A run that
    is repeated after a failure may record a blob twice, which changes no result.
    """
    spark = versions.sparkSession
    rows = versions.select("doc_id", blob_of(F.col("text")).alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    addressed = stored(rows.select("doc_id", "blob"), "blobs")
    schema = f"blob binary, rule_version string, spans {SPANS}"
    ledger = lambda: spark.read.schema(schema).parquet(ledger_path).where(F.col("rule_version") == RULE_VERSION)
    unseen = addressed.groupBy("blob").agg(F.min("doc_id").alias("first_id"))
    if exists(spark, ledger_path):
        unseen = unseen.join(ledger().select("blob"), "blob", "left_anti")
    same = rows["blob"].eqNullSafe(unseen["blob"]) & rows["doc_id"].eqNullSafe(unseen["first_id"])
    scanned = rows.join(unseen, same, "left_semi").select("blob", "text").mapInPandas(_scan, f"blob binary, spans {SPANS}")
    scanned.select("blob", F.lit(RULE_VERSION).alias("rule_version"), "spans").write.mode("append").parquet(ledger_path)
    found = ledger().where(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"])
    return addressed.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def spans_text(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of some kinds, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """``documents`` with the texts of rows that have findings redacted; other columns and
    rows stay as they are.  ``findings`` are :func:`scan_secrets`' rows."""
    spans = findings.where(F.size("spans") > 0).select(F.col("blob").alias("found_in"), "spans").dropDuplicates(["found_in"])

    @F.pandas_udf("string")
    def hide(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else redact(t, [(x["start"], x["end"]) for x in s]) for t, s in zip(texts, found)], dtype=object)

    rows = documents.select(F.struct("*").alias("row"), blob_of(F.col("text")).alias("blob"))
    joined = rows.join(spans, F.col("blob") == F.col("found_in"), "left")
    changed = joined.withColumn("text", F.when(F.col("spans").isNotNull(), hide(F.col("row.text").cast("string"), "spans")).otherwise(F.col("row.text")))
    return changed.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))
