"""Column expressions on arrays of spans: structs with ``kind``, ``start`` and exclusive ``end``.

Offsets are zero-based and measured in code points. The spans of a text are sorted by start.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.format_string("%s:%d:%d", s.kind, s.start, s.end)
    )
    return F.array_join(formatted, ",")


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Replace each group of overlapping spans in the text with a single ``mark``.

    The retained segments lie between the n-th end and the next start. They are sliced from UTF-32,
    which allows constant-time indexing, so the cost is linear regardless of the number of spans.
    """

    def redact_encoded(utf32: Column) -> Column:
        def extract_gap(end: Column, start: Column) -> Column:
            segment = utf32.substr(
                (4 * end + 1).cast("int"), (4 * (start - end)).cast("int")
            )
            return F.when(
                end <= start, F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")
            )

        ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
        starts = F.array_append(spans["start"], F.floor(F.length(utf32) / 4))
        return F.array_join(F.zip_with(ends, starts, extract_gap), mark)

    redacted = F.transform(F.array(F.encode(text, "UTF-32")), redact_encoded)[0]
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
