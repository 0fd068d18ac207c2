"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_CHARS = 1024


def text_or_empty(text: Column | str) -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each span, a struct of zero-based ``start`` and exclusive ``end``.

    Spark locates a code point by scanning from the start of the string. Splitting the text into
    chunks first keeps the cost linear when a long text has many spans.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = [
            F.floor(span[field] / _CHUNK_CHARS).cast("int")
            for field in ("start", "end")
        ]
        chunk_text = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return F.substring(
            chunk_text, span["start"] % _CHUNK_CHARS + 1, span["end"] - span["start"]
        )

    text_chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return let(
        text_chunks,
        lambda chunks: F.transform(spans, lambda span: extract_span(chunks, span)),
    )


def collect_sorted(value: Column, *sort_cols: str) -> Column:
    """Aggregate each group's non-null values into an array sorted by ``sort_cols``."""
    keyed_value = F.when(value.isNotNull(), F.struct(*sort_cols, value.alias("value")))
    return F.sort_array(F.collect_list(keyed_value))["value"]
