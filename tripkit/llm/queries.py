"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

They apply the operators of this package with the parameters used in production to the
whole ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.collocations import collocations
from tripkit.llm.decontamination import benchmark_matches
from tripkit.llm.importance import importance_draw
from tripkit.llm.languages import identify_languages, learn_languages
from tripkit.llm.line_quality import line_quality
from tripkit.llm.mixing import mix_report
from tripkit.llm.near_duplicates import near_duplicates
from tripkit.llm.quality import learn_quality, text_quality
from tripkit.llm.repeated_passages import cut_repeats
from tripkit.llm.secrets import scan_secrets, spans_text
from tripkit.llm.tables import id_remainder, table
from tripkit.llm.toxicity import ToxicityModel, learn_toxicity, toxicity_score
from tripkit.llm.training import with_label
from tripkit.llm.url_filter import judge_urls
from tripkit.llm.warc import archive_index, write_archives
from tripkit.session import new_run_dir

#: Weights of the sources in order of name, repeating; the mix has 150% of all words, and no
#: source is repeated more than twice.
MIX = {"weights": (3.0, 1.0, 2.0), "share": 1.5, "limit": 2.0}
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def _held_out(divisor: int, remainder: int) -> Column:
    return F.coalesce(id_remainder(F.col("doc_id"), divisor) == remainder, F.lit(False))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return mix_report(table(spark, data_dir, "documents"), **MIX)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Lexicon and score curve from labelled documents outside the held-out third."""
    return learn_toxicity(with_label(documents, labels, "toxic").where(~_held_out(3, 1)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of the toxic label for every document; a third of ids is held out."""
    documents = table(spark, data_dir, "documents")
    score = toxicity_score(spark, toxicity_model(documents, table(spark, data_dir, "labels")))
    scored = documents.select("doc_id", _held_out(3, 1).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list what is read back from them."""
    path = new_run_dir(spark, "llm-archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return archive_index(spark, path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by the rule list and the spam host list."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles, and which one stays."""
    return near_duplicates(table(spark, data_dir, "documents"), width=2, percent=80)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or reworded."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document; a quarter of ids is held out from learning."""
    documents = table(spark, data_dir, "documents")
    model = learn_languages(documents.where(~_held_out(4, 2)))
    found = identify_languages(documents, model, with_spans=False)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as counts and positions, from a new scan ledger."""
    found = scan_secrets(table(spark, data_dir, "documents"), new_run_dir(spark, "llm-secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans_text(F.col("spans"), ("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether enough good lines remain."""
    return line_quality(table(spark, data_dir, "documents")).drop("cleaned")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood that a document is good text; a fifth of ids is held out from learning."""
    documents = table(spark, data_dir, "documents")
    training = ~_held_out(5, 0)
    good = with_label(documents, table(spark, data_dir, "labels"), "quality").where(training & (F.col("label") == 1))
    model = learn_quality(good, documents.where(training))
    scored = text_quality(documents, model).select("doc_id", _held_out(5, 0).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere, too."""
    cut = cut_repeats(table(spark, data_dir, "documents"), new_run_dir(spark, "llm-passages"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest two- and three-word phrases of every language."""
    return collocations(table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents by likeness to the benchmark, and a draw of 5% of them."""
    return importance_draw(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
