"""Predefined jobs that apply each corpus operator to a full table and return one row per document.

Jobs read the `documents`, `labels`, `benchmark` and `pages` tables from `data_dir`. Results that
can be expressed in SQL have an equivalent `.sql` file in this directory.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe, credentials, language, licenses, quality, toxicity, warc
from feedlake.llm.corpus import in_fold, load
from feedlake.llm.decontamination import find_leaks
from feedlake.llm.near_duplicates import MinHashConfig, find_near_duplicate_groups
from feedlake.llm.repeats import RepeatSearchConfig, remove_repeats
from feedlake.plans.inputs import AS_OF
from feedlake.runtime.workspace import scratch_folder


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses mentioned in each document, using fuzzy matching.

    The base columns cover exact matches for the MIT, Apache and GNU licenses. `labels` covers all
    notices, and `score` is the best match's similarity, `1 - edits / phrase length`.
    """
    scanned = licenses.find_notices(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    phrases = [notice.phrase for notice in licenses.BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda m: (m["edits"] == 0) & m["phrase"].isin(phrases)
    )
    scores = F.transform("notices", lambda m: 1 - m["edits"] / F.length(m["phrase"]))

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        _size(base_matches).alias("n_base"),
        F.array_min(base_matches["word"]).cast("long").alias("first_word"),
        F.array_max(base_matches["word"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
        _format_spans(F.col("notices"), "label").alias("spans"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Group documents at Jaccard threshold `percent` and mark each group's lowest ID as kept."""
    docs = load(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHashConfig(shingle_words, percent)).drop(
        "digest"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels for evaluation."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or paraphrased."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _size(F.col("leaks")).alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.coalesce(F.array_max("leaks.cosine"), F.lit(0.0)).alias("cosine"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.load(spark, tokenizer_file)
    encoded = bpe.encode(
        load(spark, data_dir, "documents"), vocabulary, with_decoded=True
    )
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        _size(F.col("token_ids")).alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in every document without including their values in the output.

    The base columns cover secret assignments, access keys and long hex strings. `spans` also
    includes lower-confidence matches found next to a complementary credential part.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in credentials.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda span: span["kind"].isin(*kinds))

    return credentials.find_credentials(docs).select(
        "doc_id",
        *(_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(_format_spans(filter_by_kind(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("credentials"), "kind").alias("spans"),
    )


def archive_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read the captures back.

    If `root` is set, the indexed archives are retained in `<root>/seekable`.
    """
    root = root or scratch_folder(spark)
    warc.write_archives(load(spark, data_dir, "pages"), f"{root}/streams", as_of)
    normalized = warc.normalize_archives(spark, f"{root}/streams", f"{root}/seekable")
    if corrupt_archive := normalized.filter("error IS NOT NULL").first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.error}")
    records = warc.read_records(warc.read_index(spark, f"{root}/seekable"))
    return warc.list_captures(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Remove all repeated substrings of at least `min_bytes` and summarize the remaining text.

    `n_shared_words` counts the words in passages of at least `min_words` that also appear in
    another document, whether or not those passages meet the byte threshold for removal.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    lengths = F.transform("shared_passages", lambda span: span["end"] - span["start"])
    return remove_repeats(docs, RepeatSearchConfig(min_bytes), min_words).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("shared_passages") > 0).alias("shares_passage"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "n_shared_words"
        ),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """Evaluate document quality using rules with a bounded false rejection rate per stratum."""
    docs, labels = (load(spark, data_dir, name) for name in ("documents", "labels"))
    result = quality.evaluate_quality(
        docs, labels, stratum, quality.RiskLimit(max_false_rejection)
    )
    return result.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "risk_bound"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents for evaluation."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    models = language.train_language_models(docs.filter(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def _size(values: Column) -> Column:
    return F.size(values).cast("long")


def _format_spans(spans: Column, name: str) -> Column:
    """Format spans as a comma-separated string of `name:start:end` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[name], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
