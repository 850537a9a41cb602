import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caregauge.llm import bpe, queries
from caregauge.llm.batches import lengths_to_offsets
from caregauge.llm.merges import Merges
from tests.llm.corpora import by_id, corpus, generate_text, records, table

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's  they'RE 'll ''s !'s 12,345.6 x²",
    "ΟΔΟΣ İstanbul STRAẞE ǅ ﬁ é ́a 한글 한 😀👍🏽",
    "a b c\u0085d\x1ce​f\x00g",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext| <<|endoftext|>>",
    "a" * 5000 + " " + "ab" * 3000 + " " + "!" * 700,
]
FRAGMENTS = st.one_of(
    st.text(max_size=6),
    st.sampled_from(["'s", "'LL", " ", "\n", "<|endoftext|>", "Σ", "the", "é"]),
)


def encode_with_library(
    library_tokenizer: tokenizers.Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        library_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def reference_bpe_merge(
    symbols: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        symbols = [*symbols[:index], merges[rank][2], *symbols[index + 2 :]]
    return symbols


@pytest.mark.parametrize(
    "count", [3, 600], ids=["one tree at a time", "trees together"]
)
def test_merge_tree_applies_leftmost_lowest_rank_merge(count):
    merges = [
        (3, 0, 7),
        (0, 0, 3),
        (1, 0, 4),
        (3, 3, 5),
        (0, 1, 6),
        (6, 2, 8),
        (2, 4, 9),
    ]
    rng = random.Random(count)
    words = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 40)) for _ in range(count)]
    tokens, offsets = Merges(merges, 10).apply(
        np.concatenate(words), lengths_to_offsets(np.array([*map(len, words)]))
    )
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == [
        reference_bpe_merge(w, merges) for w in words
    ]


@settings(max_examples=150, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    texts=st.lists(st.lists(FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=4)
)
def test_encoding_matches_library_for_arbitrary_text(
    tokenizer, library_tokenizer, texts
):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library_tokenizer, texts
    )


def test_tokenization_matches_library_across_code_points(tokenizer, library_tokenizer):
    texts = [
        " ".join(f"a{c}{c}.{c}1{c}" for c in map(chr, range(start, start + 256)))
        for start in range(0, 0xD800, 256)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library_tokenizer, texts
    )


def test_whitespace_preserving_vocabulary_round_trips():
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer = bpe.Tokenizer.load(path)
    ids = tokenizer.encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.to_pylist() == encode_with_library(
        tokenizers.Tokenizer.from_file(path), EDGE_CASE_TEXTS
    )
    assert tokenizer.decode(ids).to_pylist() == EDGE_CASE_TEXTS


def test_load_rejects_unsupported_vocabulary(tokenizer, tmp_path):
    definition = json.loads(tokenizer.definition)
    definition["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="supported"):
        bpe.Tokenizer.load(str(tmp_path / "dropout.json"))


def test_encode_and_decode_handle_edge_case_rows_and_preserve_columns(
    spark, tokenizer, library_tokenizer
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
        (22, generate_text(1, 100_000)),
    ]
    documents = corpus(spark, rows).selectExpr(
        "*", "'stale' AS token_ids", "0 AS decoded"
    )
    result = records(bpe.decode(bpe.encode(documents, tokenizer), tokenizer))
    assert len(result) == len(rows) and list(result[0]) == documents.columns
    for row, ids in zip(
        result, encode_with_library(library_tokenizer, [row["text"] for row in result])
    ):
        assert (row["token_ids"], row["decoded"]) == (
            ids,
            library_tokenizer.decode(ids, skip_special_tokens=False),
        )
    assert bpe.encode_and_decode(corpus(spark, []), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids = table(
        spark, "token_ids array<int>", [(None,), ([],), ([0, None, 99_999, -1, 1],)]
    )
    assert [row["decoded"] for row in records(bpe.decode(ids, tokenizer))] == [
        "",
        "",
        '! "',
    ]


def test_token_digests_match_library_on_sample_corpus(spark, sample, library_tokenizer):
    digests = by_id(queries.token_digests(spark, sample))
    documents = records(queries.read_table(spark, sample, "documents"))
    assert len(digests) == len(documents)
    for document, ids in zip(
        documents,
        encode_with_library(library_tokenizer, [row["text"] for row in documents]),
    ):
        texts = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected = (
            document["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
        assert tuple(digests[document["doc_id"]].values()) == expected
