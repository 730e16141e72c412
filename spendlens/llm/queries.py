"""Queries that run each operator on a directory of corpus tables with production settings and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import read_corpus
from spendlens.llm.decontamination import find_contamination
from spendlens.llm.language import identify_languages, train_language_model
from spendlens.llm.near_duplicates import cluster_near_duplicates
from spendlens.llm.packing import pack_documents, repack_underfilled_sequences
from spendlens.llm.periodic import find_periodic_runs, get_most_repeated_run
from spendlens.llm.personal_data import find_personal_data, train_tagger
from spendlens.llm.personal_examples import generate_seed_examples
from spendlens.llm.personal_patterns import PATTERN_KINDS
from spendlens.llm.preferences import format_preferences
from spendlens.llm.quality import score_quality
from spendlens.llm.repeats import remove_duplicate_substrings
from spendlens.llm.secret_scan import RANDOM_KIND, find_secrets
from spendlens.llm.token_store import read_token_store, write_token_store
from spendlens.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from spendlens.llm.whitening import Whitening, fit_whitening, whiten
from spendlens.workspace import get_job_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
NUM_COMPONENTS = 16


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its cluster, linking at Hamming distance <= 2."""
    clusters_df = cluster_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=2
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, rule votes, quality score and keep/drop decision."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(
        read_corpus(spark, data_dir), least_words=50, most_repeated_percent=50
    )
    return scored_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality", "votes"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return the removed spans, remaining text and its digest.

    ``has_repeats`` is also true if a repeated 50-word passage is too short in bytes to be removed.
    """

    def sum_span_lengths(column_name: str) -> Column:
        return F.aggregate(
            column_name,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        )

    return remove_duplicate_substrings(
        read_corpus(spark, data_dir), length=400, passage_words=50
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") + F.size("passages") > 0).alias("has_repeats"),
        sum_span_lengths("passages").alias("n_repeated_words"),
        "spans",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not held out."""
    docs_df = read_corpus(spark, data_dir)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "fit"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks_df = pack_documents(read_corpus(spark, data_dir), capacity=2048, end_id=0)
    checksums_df = chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return repack_underfilled_sequences(checksums_df, capacity=2048)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    max_similarity = F.array_max("matches.similarity")
    return contamination_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        F.get(
            "matches.item_id",
            F.array_position("matches.similarity", max_similarity).cast("int") - 1,
        ).alias("item_id"),
        F.coalesce(max_similarity, F.lit(0.0)).alias("similarity"),
    )


def token_id_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, then read back each one's offset, token count and checksum."""
    path = get_job_folder(spark, output_dir, "token_id_output")
    write_token_store(read_corpus(spark, data_dir), path, end_id=2)
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        F.expr("length(ids) DIV 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the pattern matches, and all detected spans."""
    spans = F.col("spans")
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(_count_spans(spans, kind) for kind in ("assign", "access", "hex")),
        F.sha2(
            _format_spans(F.filter(spans, lambda span: span.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        _count_spans(spans, RANDOM_KIND),
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest rule matching its URL, falling back to a model learned from the rules."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def preference_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pair in the ``preferences`` table as one prompt and two completions with loss masks."""
    return preference_report(read_corpus(spark, data_dir, "preferences"))


def preference_report(turns_df: DataFrame) -> DataFrame:
    """Build the :func:`preference_formatting` report for any DataFrame of preference pairs."""
    return format_preferences(turns_df, turns_per_row=4096)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinates along the top 16 principal components."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    return whitening_report(vectors_df, fit_whitening(vectors_df, NUM_COMPONENTS))


def whitening_report(
    vectors_df: DataFrame, model: Whitening, **extra_columns: Column
) -> DataFrame:
    """Return one row per vector and ``component``, with the ``explained`` variance ratio and model error metrics.

    ``n`` counts the distinct vectors used to fit the model. ``extra_columns`` adds columns derived from ``embedding``.
    """
    variance_ratios = F.lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    whitened_df = (
        whiten(vectors_df, model)
        .withColumn("n", F.lit(model.count).cast("bigint"))
        .withColumns(extra_columns)
    )
    return whitened_df.select(
        "vec_id",
        "n",
        *extra_columns,
        F.posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        *extra_columns,
        "whitened",
        F.get(variance_ratios, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
        F.lit(model.residual).alias("residual"),
    )


def personal_data(
    spark: SparkSession, data_dir: str, labelled: str | None = None
) -> DataFrame:
    """Report each document's PII: counts and a digest of the pattern matches, and all spans including the tagger's.

    The tagger is trained on the Parquet table at ``labelled`` if given, otherwise on synthetic seed examples.
    """
    tagger = train_tagger(
        spark.read.parquet(labelled) if labelled else generate_seed_examples(spark)
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(read_corpus(spark, data_dir), tagger).select(
        "doc_id",
        *(_count_spans(pattern_spans, kind) for kind in PATTERN_KINDS),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
        (F.size("spans") > 0).alias("has_pii"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic runs of at least four periods and six words.

    Includes the most repeated run, a digest of all runs and a digest of the collapsed text.
    """
    return periodic_run_report(read_corpus(spark, data_dir))


def periodic_run_report(docs_df: DataFrame) -> DataFrame:
    """Build the :func:`periodic_runs` report for any DataFrame of documents."""
    run_lines = F.expr(
        r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    )
    runs_df = find_periodic_runs(docs_df, least_words=6, least_repeats=4).withColumn(
        "best", get_most_repeated_run(F.col("runs"))
    )
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
