"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--resume]

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the
last preserves its input columns, recomputing ``n_chars`` where the text changed.
The first stage drops null and very short texts, and the third drops duplicate rows. Extra columns pass
through unchanged, and empty input produces empty output. See ``caregauge.llm.documents`` for tie-breaking rules.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm.bpe import Tokenizer
from caregauge.llm.documents import filter_nonblank_documents
from caregauge.llm.line_dedup import remove_repeated_lines
from caregauge.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    build_packing_manifest,
)
from caregauge.llm.paragraph_dedup import deduplicate_paragraphs
from caregauge.llm.quality import drop_low_quality, learn_quality_rules
from caregauge.llm.queries import read_table
from caregauge.llm.simhash import drop_near_duplicates
from caregauge.session import start_session
from caregauge.sources.provenance import (
    files_fingerprint,
    fingerprint,
    read_manifest,
    write_stage,
)
from caregauge.sources.storage import output_folder, write_table


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` to the text of ``docs``, recompute ``n_chars`` and drop any columns the operator adds."""
    transformed = operator(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return transformed.select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the ``labels`` table."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line. A duplicate document is kept with empty text."""
    return _apply_text_operator(docs, remove_repeated_lines)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. All empty documents form one cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages that exactly or nearly duplicate earlier text, then drop blank documents."""
    return _apply_text_operator(
        docs, lambda df: filter_nonblank_documents(deduplicate_paragraphs(df))
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 2,048-token sequences."""
    return build_packing_manifest(docs, Tokenizer.load())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def _fingerprint_side_inputs(
    spark: SparkSession, sf_dir: str, stage: Callable
) -> dict[str, str | None]:
    """Return fingerprints of a stage's inputs other than the documents."""
    if stage is quality_rules:
        return {"labels": files_fingerprint(read_table(spark, sf_dir, "labels"))}
    return (
        {"vocabulary": fingerprint(Tokenizer.load().definition)}
        if stage is best_fit_packing
        else {}
    )


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet and read back. It goes to a subdirectory of ``output`` named after
    the stage or, by default, to the shared checkpoint directory, where it lasts until the application ends.
    ``resume`` reuses each completed stage whose corpus, labels, vocabulary and upstream output are unchanged.
    """
    docs = read_table(spark, sf_dir, "documents")
    upstream_id = files_fingerprint(docs)
    for name, stage in STAGES:
        stage_dir = output_folder(spark, output, name)
        inputs = {"documents": upstream_id} | _fingerprint_side_inputs(
            spark, sf_dir, stage
        )
        manifest = resume and read_manifest(spark, stage_dir)
        if manifest and not manifest.changed(inputs):
            docs = spark.read.parquet(stage_dir)
        else:
            docs = write_stage(stage(spark, docs, sf_dir), stage_dir, inputs)
        upstream_id = read_manifest(spark, stage_dir).id
    return docs


def store_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Write the token IDs of a completed run's packed sequences to ``<output>/sequences``."""
    docs = spark.read.parquet(output_folder(spark, output, STAGES[-2][0]))
    sequences = assemble_sequences(
        pack_pieces(tokenize_and_split(docs, Tokenizer.load()))
    )
    return write_table(sequences, output_folder(spark, output, "sequences"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where each stage's result is kept")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished",
    )
    options = parser.parse_args()
    session = start_session("corpus pipeline")
    pieces = run(session, options.corpus, options.output, options.resume)
    print(
        f"{pieces.count()} pieces packed into {store_sequences(session, options.output).count()} sequences"
    )
