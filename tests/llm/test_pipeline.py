import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    by_id,
    generate_text,
    records,
    table,
    with_clashing_columns,
)


def write_corpus(
    spark, corpus_dir: Path, rows: list[tuple], labels: list[tuple]
) -> str:
    documents_df = table(spark, "doc_id long, text string", rows)
    documents_df = documents_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    documents_df = with_clashing_columns(documents_df).selectExpr(
        "*", "'mine' AS removed_lines"
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_tokenizer):
    clean_docs = {n: generate_text(n, 120) for n in range(20)}
    low_quality_docs = {
        n: generate_text(n, 120).replace(" ", "### ") for n in range(20, 30)
    }
    footer = generate_text("footer", 12)
    passage = generate_text("passage", 80)
    edge_case_docs = {
        30: None,
        31: f"{generate_text(31, 40)}\n{footer}",
        32: f"{generate_text(32, 40)}\n{footer}!",
        33: clean_docs[0].replace("a", "A"),
        34: f"{generate_text(34, 200)} {passage} {generate_text(-34, 200)}",
        35: f"{generate_text(35, 200)} {passage} {generate_text(-35, 200)}",
        36: generate_text(36, 20_000),
        37: passage,
        38: clean_docs[2],
        None: generate_text("no id", 30),
    }
    rows = [
        *(clean_docs | low_quality_docs | edge_case_docs).items(),
        (1, clean_docs[1]),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path / "corpus", rows, [(n, int(n < 20)) for n in range(5, 27)]
    )
    pieces = records(corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out")))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered, line_deduped, doc_deduped, final = map(by_id, stage_dfs)
    assert set(filtered) == set(clean_docs | edge_case_docs) - {30}
    assert (line_deduped[31]["text"], line_deduped[32]["text"]) == (
        edge_case_docs[31],
        generate_text(32, 40),
    )
    assert set(doc_deduped) == set(filtered) - {33} and stage_dfs[2].count() == len(
        doc_deduped
    )
    assert {
        n for n in final if final[n]["text"] != (clean_docs | edge_case_docs)[n]
    } == {32, 35}
    assert set(doc_deduped) - set(final) == {37, 38}
    assert final[35]["text"] == f"{generate_text(35, 200)} {generate_text(-35, 200)}"
    assert all(
        row["n_chars"] == len(row["text"]) and row["removed_lines"] == "mine"
        for row in final.values()
    )
    token_count = sum(
        len(library_tokenizer.encode(row["text"], add_special_tokens=False).ids) + 1
        for row in final.values()
    )
    assert {piece["doc_id"] for piece in pieces} == set(final) and sum(
        piece["length"] for piece in pieces
    ) == token_count
    sequences = by_id(
        corpus_pipeline.store_sequences(spark, f"{tmp_path}/out"), "sequence_id"
    )
    for piece in pieces:
        token_id_bytes = sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        assert zlib.crc32(token_id_bytes) == piece["ids_crc32"]


def test_resume_skips_completed_stages_and_recomputes_stale_outputs(
    spark, tmp_path, monkeypatch
):
    executed_stages, failing_stages = [], set()

    def make_stage(name: str):
        def run_stage(spark, documents_df, corpus_dir):
            if name in failing_stages:
                raise RuntimeError("stopped")
            executed_stages.append(name)
            return documents_df.selectExpr("doc_id", f"concat(text, '{name}') AS text")

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stage, "abc")])
    old_corpus_dir, new_corpus_dir = (
        write_corpus(spark, tmp_path / text, [(1, text)], []) for text in ("old", "new")
    )
    corpus_pipeline.run(spark, old_corpus_dir, f"{tmp_path}/out")
    failing_stages.add("b")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, new_corpus_dir, f"{tmp_path}/out")
    failing_stages.clear()
    for _ in range(2):
        assert (
            corpus_pipeline.run(spark, new_corpus_dir, f"{tmp_path}/out", resume=True)
            .first()
            .text
            == "newabc"
        )
    assert executed_stages == [*"abc", "a", *"bc"]
    assert (
        corpus_pipeline.run(spark, old_corpus_dir, f"{tmp_path}/out", resume=True)
        .first()
        .text
        == "oldabc"
    )


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
