"""Jobs that run the operators on the Parquet tables in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has
``doc_id`` and ``quality``, ``benchmark`` has ``item_id`` and ``text``, and ``embeddings`` has
``vec_id``, ``embedding`` and ``label``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallymark.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    inputs,
    language_id,
    licenses,
    merge_dropout,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    token_alignment,
    token_files,
    tokenizing,
)
from tallymark.sources.scratch import resolve_output_folder


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = embedding_dedup.MIN_COSINE
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and select one per cluster to keep."""
    return embedding_dedup.near_duplicates(
        inputs.table(spark, data_dir, "embeddings"), min_cosine
    )


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write document token ids to Huffman-coded files, then read them back and checksum the ids."""
    output_path = resolve_output_folder(spark, out_dir, "tokens")
    tokens_df = tokenizing.tokenize_documents(
        inputs.read_documents(spark, data_dir), tokenizer_file
    )
    token_files.write(tokens_df, output_path)
    stored_df = token_files.read(spark, output_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def file_licenses(
    spark: SparkSession, files: str, min_similarity: float = licenses.MIN_SIMILARITY
) -> DataFrame:
    """Detect the licence of each file in a Parquet table of ``doc_id``, ``path`` and ``text``."""
    return licenses.detect_licenses(
        spark.read.parquet(files), min_similarity=min_similarity
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data with keyed, format-preserving pseudonyms.

    The key is read from the ``spark.tallymark.pseudonymSecret`` setting.
    """
    docs_df = inputs.table(spark, data_dir, "documents")
    return pseudonyms.pseudonymize(docs_df, inputs.get_pseudonym_key(spark))


def language_model(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Train the language identifier and return it as a table for reuse by document_languages."""
    return _train_language_model(spark, data_dir, model_file).to_table(spark)


def document_languages(
    spark: SparkSession,
    data_dir: str,
    model_file: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training.

    If a ``saved_model`` path is given, training is skipped and the ``lang`` column is not required.
    """
    if saved_model:
        model = language_id.LanguageModel.from_table(
            spark.read.parquet(saved_model), model_file
        )
    else:
        model = _train_language_model(spark, data_dir, model_file)
    predictions_df = language_id.predict(inputs.read_documents(spark, data_dir), model)
    is_holdout = inputs.is_language_holdout()
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    min_match: int = decontamination.MIN_MATCH,
    min_coverage: float = decontamination.MIN_COVERAGE,
) -> DataFrame:
    """Flag documents that contain a large fraction of a benchmark item, in any order."""
    docs_df = inputs.read_documents(spark, data_dir)
    benchmark_df = inputs.table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        docs_df, benchmark_df, min_match, min_coverage
    )


def simhash_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Compute each document's SimHash fingerprint and cluster the near-duplicates."""
    return simhash.near_duplicates(
        inputs.read_documents(spark, data_dir), shingle_words, max_distance
    )


def quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return it as a table for reuse by quality_scores."""
    return _train_quality_model(spark, data_dir).to_table(spark)


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    min_score: float = quality.MIN_SCORE,
    saved_model: str | None = None,
) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels from training.

    If a ``saved_model`` path is given, training is skipped and no ``labels`` table is required.
    """
    if saved_model:
        model = quality.QualityModel.from_table(spark.read.parquet(saved_model))
    else:
        model = _train_quality_model(spark, data_dir)
    return quality.score(inputs.read_documents(spark, data_dir), model).select(
        "doc_id",
        inputs.is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document and flag those specific to its source.

    Each document is treated as a repository owned by its source. ``spans`` lists the full regex
    matches as ``kind:start:end``, plus an ``owned`` span for each value that looks like a live
    credential and is not widely copied. ``base_sha256`` hashes the list without ``owned`` spans.
    """
    docs_df = inputs.table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        col("source").alias("owner"),
        col("doc_id").alias("repository"),
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    kind_order = lit([*base_kinds, secret_scan.OWNED])

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        text = concat_ws(":", kind, start, end)
        rank = array_position(kind_order, kind)
        return struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return array_join(array_distinct(sort_array(spans)["text"]), ",")

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    base = filter_findings("kind", *base_kinds)
    owned = filter_findings("verdict", secret_scan.OWNED)
    base_spans = transform(
        base, lambda f: build_span(f["kind"], f["match_start"], f["end"])
    )
    owned_spans = transform(
        owned, lambda f: build_span(f["verdict"], f["start"], f["end"])
    )
    return secret_scan.report_secrets(docs_df).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, owned_spans)).alias("spans"),
        count_findings("verdict", secret_scan.OWNED),
        count_findings("verdict", secret_scan.COPIED),
    )


def dropout_pieces(
    spark: SparkSession,
    data_dir: str,
    model_file: str | None = None,
    dropout: float = merge_dropout.DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Encode each document as SentencePiece ids with merge-dropout and check that they decode."""
    return merge_dropout.encode(
        inputs.read_documents(spark, data_dir), model_file, dropout, seed
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    max_words: int = collocations.MAX_WORDS,
    min_count: int = collocations.MIN_COUNT,
    top: int = collocations.TOP_PHRASES,
) -> DataFrame:
    """Return the top collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    phrases_df = collocations.mine_collocations(
        inputs.read_documents(spark, data_dir), max_words, min_count, top
    )
    short_names = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "word_count": "n",
    }
    return phrases_df.withColumnsRenamed(short_names)


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens and return a summary.

    ``groups_sha256`` is the hash of the alignment groups, or empty if the text has no tokens.
    """
    alignment_df = token_alignment.align_tokens(
        inputs.read_documents(spark, data_dir), tokenizer_file, model_file
    )
    report_df = token_alignment.build_alignment_report(
        alignment_df, lambda groups: when(groups == "", "").otherwise(sha2(groups, 256))
    )
    return report_df.withColumnRenamed("groups", "groups_sha256")


def token_translations(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Count how often each byte-level BPE id overlaps each SentencePiece id in the documents."""
    alignment_df = token_alignment.align_tokens(
        inputs.read_documents(spark, data_dir), tokenizer_file, model_file
    )
    return token_alignment.count_token_pairs(alignment_df)


def texts_without_repeats(
    spark: SparkSession, data_dir: str, min_length: int = substring_dedup.MIN_LENGTH
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller id."""
    deduplicated_df = substring_dedup.deduplicate_substrings(
        inputs.read_documents(spark, data_dir), min_length
    )
    return deduplicated_df.select("doc_id", "text", "spans")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = substring_dedup.MIN_LENGTH
) -> DataFrame:
    """Report how much texts_without_repeats removes per document and hash the remaining content."""
    return substring_dedup.deduplicate_substrings(
        inputs.read_documents(spark, data_dir), min_length
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _train_language_model(
    spark: SparkSession, data_dir: str, model_file: str | None
) -> language_id.LanguageModel:
    docs_df = inputs.read_documents(spark, data_dir)
    return language_id.train(docs_df.filter(~inputs.is_language_holdout()), model_file)


def _train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    return quality.train(
        inputs.read_documents(spark, data_dir),
        inputs.read_training_labels(spark, data_dir),
    )
