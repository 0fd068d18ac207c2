"""Formatting conversations of typed content parts as training text with a loss mask.

A turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>``. Its content is a list of
text, image, audio and document parts, which visitors convert to text or numbered placeholders and
to token counts. Every control token begins with ``<|``, and escaping inserts a backslash between
those two characters, so input text cannot inject one. Everything here runs in the JVM.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.llm.columns import (
    collect_sorted,
    let,
    extract_substrings,
    text_or_empty,
)
from tranchebook.operators.ordered import RunningAggregate, with_running_aggregates

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

# Separates adjacent text parts, which could otherwise form a control token when concatenated.
TEXT_BREAK = "<|text|>"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


class PartVisitor(ABC):
    """Base visitor that builds a column expression for each content part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text."""
        part_type = _get_part_type(part)
        return (
            F.when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the expression for a text part with ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the expression for an image part with ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the expression for an audio part with ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the expression for a document with ``uri`` and ``pages``, or an unknown type."""


@dataclass(frozen=True)
class PartRenderer(PartVisitor):
    """Renders a part as text or a placeholder. ``number`` is the running attachment count."""

    number: Column

    def text(self, part: Column) -> Column:
        return escape(text_or_empty(part["text"]))

    def image(self, part: Column) -> Column:
        return F.format_string("<|image_%d|>", self.number)

    def audio(self, part: Column) -> Column:
        return F.format_string("<|audio_%d|>", self.number)

    def document(self, part: Column) -> Column:
        return F.format_string("<|document_%d|>", self.number)


@dataclass(frozen=True)
class TokenCostEstimator(PartVisitor):
    """Computes the number of tokens a part expands to. Text is estimated from its byte length.

    A missing or out-of-range size counts as one patch, one token or one page.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return F.ceil(
            F.octet_length(text_or_empty(part["text"])) / self.bytes_per_token
        )

    def image(self, part: Column) -> Column:
        x_patches, y_patches = [
            _to_unit_count(part[dim] / self.patch_pixels) for dim in ("width", "height")
        ]
        return x_patches * y_patches

    def audio(self, part: Column) -> Column:
        return _to_unit_count(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _to_unit_count(part["pages"]) * self.tokens_per_page


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of ``part_type``, with null for any omitted ``PART_FIELDS``."""
    values = {name: fields.get(name, F.lit(None)) for name in PART_FIELDS} | {
        "type": F.lit(part_type)
    }
    return F.struct(
        *[value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items()]
    )


def format_conversations(
    turns: DataFrame,
    token_estimator: PartVisitor = TokenCostEstimator(),
    trained_role: str = "assistant",
    trains_turn_end: bool = False,
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and a ``parts`` array as training text.

    Returns one row per conversation and zero-based ``segment``. Conversations with more than
    ``turns_per_segment`` turns are split into segments so that no row is too large for a task. Each
    row has ``n_turns``, ``text``, ``loss_spans`` covering the text parts of ``trained_role``,
    ``attachments`` in placeholder order, and ``n_tokens``, which includes expanded attachments.
    Spans are zero-based code point offsets with an exclusive end. With ``trains_turn_end``, the
    loss also covers that role's end-of-turn tokens, so that the model learns to stop.

    Turns are ordered by ``turn``, then role, then parts, nulls last; duplicate rows are kept. A
    null role, null text or turn without parts is treated as empty. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    sort_cols = [F.asc_nulls_last(name) for name in ("turn", "role", "parts")]
    selected_df = turns.select("conv_id", "turn", "role", "parts")
    numbered_df = with_running_aggregates(
        selected_df, ["conv_id"], sort_cols, turn_no=RunningAggregate(F.sum, F.lit(1))
    )
    parts_df = numbered_df.select(
        *("conv_id", "turn", "turn_no"),
        F.floor((F.col("turn_no") - 1) / turns_per_segment).alias("segment"),
        text_or_empty("role").alias("role"),
        F.greatest(F.size("parts") - 1, F.lit(0)).alias("last_part_no"),
        F.posexplode_outer("parts").alias("part_no", "part"),
    )
    rendered_df = _render_parts(parts_df.fillna({"part_no": 0}), token_estimator)

    body_end = F.col("start") + F.length("body")
    loss_start = F.when(F.col("is_text"), F.col("start")).otherwise(body_end)
    loss_end = body_end + F.length("tail") if trains_turn_end else body_end
    loss_span = F.struct(loss_start.alias("start"), loss_end.alias("end"))
    has_loss_span = (F.col("role") == trained_role) & (loss_start < loss_end)
    attachment = F.struct(
        "number",
        "part.type",
        "part.uri",
        "turn",
        "start",
        body_end.alias("end"),
        "n_tokens",
    )
    part_order = ("turn_no", "part_no")
    return rendered_df.groupBy("conv_id", "segment").agg(
        F.count_if(F.col("part_no") == 0).alias("n_turns"),
        F.array_join(
            collect_sorted(F.concat("head", "body", "tail"), *part_order), ""
        ).alias("text"),
        collect_sorted(F.when(has_loss_span, loss_span), *part_order).alias(
            "loss_spans"
        ),
        collect_sorted(F.when(~F.col("is_text"), attachment), *part_order).alias(
            "attachments"
        ),
        F.sum(F.col("n_tokens") + F.col("control_tokens")).alias("n_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns with ``role`` and unescaped ``content``."""
    start_re, sep_re, end_re = map(re.escape, (TURN_START, ROLE_END, TURN_END))

    def build_turn(fields: Column) -> Column:
        role, content = [unescape(F.get(fields, index)) for index in (0, 1)]
        return F.struct(role.alias("role"), content.alias("content"))

    turns = F.filter(F.split(text, start_re), lambda _, index: index > 0)
    return F.transform(
        turns, lambda turn: let(F.split(turn, f"{sep_re}|{end_re}"), build_turn)
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the substrings of formatted text covered by the loss mask."""
    return F.transform(extract_substrings(text, loss_spans), unescape)


def escape(text: Column) -> Column:
    """Add one backslash wherever ``<`` and ``|`` are separated by zero or more backslashes."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`, restoring the original text exactly."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _render_parts(parts_df: DataFrame, token_estimator: PartVisitor) -> DataFrame:
    """Add each part's ``body``, its ``start`` offset, and ``head`` and ``tail`` control tokens."""
    window = Window.partitionBy("conv_id", "segment").orderBy("turn_no", "part_no")
    part, is_text = F.col("part"), F.col("is_text")
    is_first = F.col("part_no") == 0
    is_last = F.col("part_no") == F.col("last_part_no")
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    follows_text = is_text & F.lag(is_text).over(window)
    body_tail_len = F.length("body") + F.length("tail")
    # Each turn costs one token for its role plus three control tokens.
    control_tokens = (
        F.when(is_first, 4).when(F.col("head") == TEXT_BREAK, 1).otherwise(0)
    )
    return (
        parts_df.withColumn("is_text", _get_part_type(part) == "text")
        .withColumn("number", F.count_if(~is_text).over(window))
        .withColumn(
            "head",
            F.when(is_first, header).when(follows_text, TEXT_BREAK).otherwise(""),
        )
        .withColumn("body", PartRenderer(F.col("number")).visit(part))
        .withColumn("tail", F.when(is_last, TURN_END).otherwise(""))
        .withColumn(
            "start",
            F.sum(F.length("head") + body_tail_len).over(window) - body_tail_len,
        )
        .withColumns(
            {"n_tokens": token_estimator.visit(part), "control_tokens": control_tokens}
        )
    )


def _get_part_type(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text"))


def _to_unit_count(amount: Column) -> Column:
    return F.when(amount.between(1, 2**31), F.ceil(amount)).otherwise(1)
