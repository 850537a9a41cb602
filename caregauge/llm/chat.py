"""Format conversations for training and mark the text spans used to compute the loss."""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.llm.batches import Columns, apply_arrow_udf, map_partitions
from caregauge.llm.template_syntax import unescape_control
from caregauge.llm.templates import ChatTemplate
from caregauge.operators.joins import salted_join

TURNS_PER_PART = 256
CHATML_TEMPLATE = r"""
{%- set turn_start = '<|im_start|>' -%}
{%- set turn_end = '<|im_end|>' ~ '\n' -%}
{%- for message in messages -%}
    {{- turn_start }}{{ message.role | urlencode }}{{ '\n' -}}
    {%- if message.role == 'assistant' -%}
        {%- generation %}{{ message.content | escape_control }}{% endgeneration -%}
    {%- else -%}
        {{- message.content | escape_control -}}
    {%- endif -%}
    {{- turn_end -}}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
"""
_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)
_DIGEST_COLUMNS = {
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


def _render_batch(template: ChatTemplate, *arguments: pa.Array) -> Columns:
    parts = list(
        map(template.render, *(argument.to_pylist() for argument in arguments))
    )
    return {
        "text": [part.text for part in parts],
        "loss_spans": [part.generated for part in parts],
    }


def _join_first_messages(parts: DataFrame, turns: DataFrame) -> DataFrame:
    """Hand the first message of a conversation in several parts to each of them, without bringing them together."""
    join_key = F.struct("stretch.conv_id").alias("conversation")
    first_messages = turns.filter("NOT is_whole").groupBy(join_key)
    first_messages = first_messages.agg(
        F.min("message").alias("opener"), F.count("*").alias("turns")
    )
    parts = parts.select("*", join_key)
    return salted_join(
        parts,
        first_messages,
        ["conversation"],
        "left",
        spread_by=["first_turn"],
        counted_in="turns",
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, using ``CHATML_TEMPLATE`` by default.

    Each conversation produces one row per non-empty range of ``turns_per_part`` turn numbers (usually just one),
    with at most that many turns per row. Concatenating the texts by ``first_turn`` gives the full rendering. Output
    columns are ``conv_id``, ``first_turn`` (zero-based), ``is_whole``, ``text`` and ``loss_spans`` (code point
    offsets into that row's text).

    A null role or text is treated as empty, and null turns sort first. Rows with duplicate turn numbers are all kept,
    ordered by role and text. Rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    template = template or ChatTemplate(CHATML_TEMPLATE, add_generation_prompt=False)
    turns = turns.selectExpr(
        f"struct(conv_id, greatest(turn, 0) div {turns_per_part} AS number) AS stretch",
        "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS content) AS message",
    )
    conv_window = Window.partitionBy("stretch.conv_id")
    turn_ranges = (
        turns.groupBy("stretch")
        .count()
        .withColumn("total", F.sum("count").over(conv_window))
    )
    turn_ranges = turn_ranges.withColumn(
        "through", F.sum("count").over(conv_window.orderBy("stretch.number"))
    )
    turn_ranges = turn_ranges.selectExpr(
        "stretch",
        "total",
        "through - count AS earlier",
        f"count = total AND count <= {turns_per_part} AS is_whole",
    )
    # A turn range splits into multiple parts only if it has duplicate turn numbers.
    row_index = (
        "row_number() OVER (PARTITION BY stretch, is_whole ORDER BY message) - 1"
    )
    turns = turns.join(turn_ranges, "stretch").withColumn(
        "first_turn",
        F.expr(f"earlier + ({row_index}) div {turns_per_part} * {turns_per_part}"),
    )
    parts = turns.groupBy("stretch", "is_whole", "first_turn", "total").agg(
        F.sort_array(F.collect_list("message")).alias("messages")
    )
    return_type = "text string, loss_spans array<struct<start: long, end: long>>"
    input_cols = ["messages", "first_turn", "total"]
    if template.needs_opener:
        parts = _join_first_messages(parts, turns)
        input_cols = [*input_cols, "opener"]
    rendered = apply_arrow_udf(
        partial(_render_batch, template), return_type, *input_cols
    )
    return parts.withColumn("rendered", rendered).select(
        "stretch.conv_id", "first_turn", "is_whole", "rendered.*"
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse ``CHATML_TEMPLATE`` output into (role, text) pairs."""
    return [
        (unquote(role), unescape_control(content))
        for role, content in _CHATML_TURN_PATTERN.findall(text)
    ]


def _compute_digest(conv_id: object, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape_control(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for rows in batched(
        (
            _compute_digest(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        ),
        10_000,
    ):
        yield dict(zip(["conv_id", *_DIGEST_COLUMNS], zip(*rows)))


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse ``CHATML_TEMPLATE`` output and compute per-conversation digests for integrity checks.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. SHA-256 must be computed sequentially, so the
    parts of a long conversation stream through one task in order; single-part conversations are not shuffled.
    """
    columns = {"conv_id": dict(formatted.dtypes)["conv_id"]} | _DIGEST_COLUMNS
    multipart = (
        formatted.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    compute_digests = partial(
        map_partitions,
        function=_digests,
        schema=", ".join(map(" ".join, columns.items())),
    )
    return compute_digests(formatted.filter("is_whole")).union(
        compute_digests(multipart)
    )
