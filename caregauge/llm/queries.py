"""Corpus jobs with their production settings. Each reads full tables stored as ``<name>.parquet`` in a folder."""

import hashlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm import bpe, chat, kept_models, packing, quality, warc
from caregauge.llm.centroids import cluster_vectors
from caregauge.llm.embedding_dedup import find_near_duplicate_vectors
from caregauge.llm.languages import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from caregauge.llm.line_dedup import remove_repeated_lines
from caregauge.llm.paragraph_dedup import deduplicate_paragraphs
from caregauge.llm.simhash import near_duplicate_groups
from caregauge.llm.suffix_dedup import remove_repeated_passages
from caregauge.llm.templates import ChatTemplate
from caregauge.llm.vectors import (
    filter_finite_vectors,
    quantise_embedding,
    most_common_dimension,
)
from caregauge.llm.whitening import fit_whitening
from caregauge.sources.editions import next_edition
from caregauge.sources.storage import output_folder
from caregauge.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def packed_sequences(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return packing.build_packing_manifest(
        _read_texts(spark, folder), bpe.Tokenizer.load(vocabulary)
    )


def training_sequences(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Build the training sequences, with their token ids and the start offset of each document piece."""
    pieces = packing.tokenize_and_split(
        _read_texts(spark, folder), bpe.Tokenizer.load(vocabulary)
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces))


def encoded_documents(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the token ids of each document."""
    return bpe.encode(_read_texts(spark, folder), bpe.Tokenizer.load(vocabulary)).drop(
        "text"
    )


def token_digests(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparison with another tokenizer's output."""
    return bpe.encode_and_decode(
        _read_texts(spark, folder), bpe.Tokenizer.load(vocabulary)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are within an edit distance of three of an earlier line."""
    return remove_repeated_lines(_read_texts(spark, folder)).withColumn(
        "n_removed_lines", F.size("removed_lines")
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read them back and list the records.

    The archives are published as the current edition of the ``archives`` folder only after being read back without gaps.
    """
    inherited_columns = ["payload_bytes", "payload_digest"]
    with next_edition(spark, output_folder(spark, output, "archives")) as archive_dir:
        warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
        records = warc.read_archives(spark, archive_dir).withColumn(
            "payload_bytes", F.length("payload").cast("long")
        )
        pages = warc.recover_records(
            records.drop("payload"),
            inherited_columns,
            output_folder(spark, output, "quarantine"),
            strict=True,
        )
    return pages.select("page_id", *inherited_columns, "record_type", "refers_to")


def salvaged_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recover all intact WARC records under a folder, with their payloads. Gaps are logged in ``quarantine``."""
    return warc.recover_records(
        warc.read_archives(spark, folder),
        ["payload"],
        output_folder(spark, output, "quarantine"),
    )


def formatted_chats(
    spark: SparkSession, folder: str, template: str | None = None
) -> DataFrame:
    """Render each conversation as training text, with the spans on which the loss is computed."""
    source = (
        Path(template).read_text(encoding="utf-8") if template else chat.CHATML_TEMPLATE
    )
    turns = read_table(spark, folder, "conversations")
    return chat.format_conversations(
        turns, ChatTemplate(source, add_generation_prompt=False)
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ by at most three bits."""
    return near_duplicate_groups(_read_texts(spark, folder))


def deduplicated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicate paragraphs and exact duplicate passages, keeping the first occurrence of each."""
    return deduplicate_paragraphs(_read_texts(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality rules from the labelled documents and evaluate all documents against them."""
    documents = _read_texts(spark, folder)
    rules = quality.learn_quality_rules(documents, read_table(spark, folder, "labels"))
    return quality.evaluate_quality(documents, rules).drop("text")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least fifty words that occur earlier in the corpus."""
    return remove_repeated_passages(_read_texts(spark, folder))


def embedding_clusters(
    spark: SparkSession,
    folder: str,
    clusters: int = 8,
    dimensions: int = 64,
    rounds: int = 10,
    keep_model: str | None = None,
) -> DataFrame:
    """Return each embedding's cluster, squared centroid distance, cluster and total inertia, and centroid digest."""
    clustering = cluster_vectors(
        read_table(spark, folder, "embeddings"), clusters, dimensions, rounds, seed=3
    )
    if keep_model:
        kept_models.keep_model(spark, clustering.model, keep_model)
    inertias = clustering.inertias()
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": F.lit(inertias).cast("array<long>")[F.col("cluster")],
            "inertia": F.lit(sum(inertias)).cast("long"),
            "centroid_sha256": F.lit(digests).cast("array<string>")[F.col("cluster")],
        }
    )


def whitened_embeddings(
    spark: SparkSession,
    folder: str,
    components: int = 32,
    keep_model: str | None = None,
) -> DataFrame:
    """Project each embedding onto the leading principal components, scaled to unit variance."""
    embeddings = read_table(spark, folder, "embeddings")
    whitening = fit_whitening(embeddings, components)
    if keep_model:
        kept_models.keep_model(spark, whitening, keep_model)
    return whitening.apply(embeddings).drop("embedding")


def _scaled_squared_distance(vectors: DataFrame, count: int, origin: int) -> Column:
    """Return an integer embedding's squared distance from the mean times ``count**2``, or null on int64 overflow."""
    elements = vectors.select(F.posexplode("embedding"))
    sums = [
        total
        for _, total in sorted(
            elements.groupBy("pos").agg(F.sum(F.col("col") - origin)).collect()
        )
    ]
    deviations = F.zip_with(
        "embedding",
        F.lit(sums).cast("array<long>"),
        lambda value, total: F.try_subtract(
            F.try_multiply(value - origin, F.lit(count)), total
        ),
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def whitening_report(
    spark: SparkSession, folder: str, components: int = 32
) -> DataFrame:
    """Return one row per embedding and whitened component, with metrics for validating the whitening.

    Embeddings are quantised to a grid far from the origin, where computing covariance without centring loses precision.
    """
    origin = 1_000_000
    vectors = filter_finite_vectors(read_table(spark, folder, "embeddings"))
    dimensions = most_common_dimension(vectors)
    vectors = vectors.filter(F.size("embedding") == dimensions).withColumn(
        "embedding", quantise_embedding(64, origin)
    )
    whitening = fit_whitening(vectors, components, dimensions)
    whitened = whitening.apply(vectors).withColumn(
        "deviation", _scaled_squared_distance(vectors, whitening.count, origin)
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitening.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(whitening.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(whitening.identity_error(vectors)).alias("identity_error"),
    )


def document_languages(
    spark: SparkSession, folder: str, keep_model: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split. The rest are marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = train_language_model(documents.filter("NOT held_out"))
    if keep_model:
        kept_models.keep_model(spark, model, keep_model)
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_family"
    )


def model_results(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Apply a clustering, whitening or language identification model saved by an earlier job."""
    loaded_model = kept_models.load_model(spark, model)
    if isinstance(loaded_model, LanguageModel):
        return identify_languages(_read_texts(spark, folder), loaded_model).drop("text")
    return loaded_model.apply(read_table(spark, folder, "embeddings")).drop("embedding")
