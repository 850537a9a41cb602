"""CLI tests. All documents, turns and pages are synthetic, and the archive is deliberately corrupted."""

from pathlib import Path

import numpy as np
import pytest

from caregauge.llm import cli, warc
from tests.llm.corpora import generate_text, records, table


@pytest.fixture
def run_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)

    def run(job: str, data_dir: Path, *options: str) -> list[dict]:
        cli.main(
            [job, "--data", str(data_dir), "--output", f"{tmp_path}/out", *options]
        )
        return records(spark.read.parquet(f"{tmp_path}/out/{job}"))

    return run


def test_written_ids_and_sequences_match_document_tokens(
    spark, tmp_path, run_job, library_tokenizer
):
    text = generate_text("document", 30)
    table(spark, "doc_id long, text string", [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids = library_tokenizer.encode(text, add_special_tokens=False).ids
    assert {
        row["doc_id"]: row["token_ids"]
        for row in run_job("encoded_documents", tmp_path)
    } == {1: ids, 2: []}
    (sequence,) = run_job("training_sequences", tmp_path)
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == [*ids, 0, 0] and sequence[
        "doc_ids"
    ] == [1, 2]


def test_renders_chats_with_custom_template(spark, tmp_path, run_job):
    turns = table(
        spark,
        "conv_id long, turn int, role string, text string",
        [(1, 1, "bot", "yes"), (1, 0, "me", "hi")],
    )
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    template_path = tmp_path / "template.txt"
    template_path.write_text(
        "{% for turn in messages %}[{{ turn.role }}]{{ turn.content }}{% endfor %}"
    )
    (chat,) = run_job("formatted_chats", tmp_path, "--template", str(template_path))
    assert chat["text"] == "[me]hi[bot]yes"


def test_salvage_writes_valid_records_and_quarantines_corrupt_ranges(
    spark, tmp_path, run_job, caplog
):
    pages = table(
        spark,
        "page_id long, url string, html string",
        [(n, None, generate_text(n % 2, 20)) for n in range(3)],
    )
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/archives")
    archive = next(tmp_path.glob("archives/*.warc.gz"))
    archive.write_bytes(b"rubbish" + archive.read_bytes())
    recovered = run_job("salvaged_records", tmp_path / "archives")
    assert {row["page_id"]: row["payload"].decode() for row in recovered} == {
        n: generate_text(n % 2, 20) for n in range(3)
    }
    (gap,) = records(spark.read.parquet(f"{tmp_path}/out/quarantine"))
    assert (gap["offset"], gap["length"], gap["fault"]) == (0, 7, "no version line")
    assert "7 bytes in 1 gaps" in caplog.text
