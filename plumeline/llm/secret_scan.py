"""Detect credentials and use distinct owner counts to separate leaks from examples.

A value shared by many unrelated owners is assumed to come from a tutorial or test suite. A
random-looking value with a single owner is probably live. Only hashes of the values are shuffled
or stored, and all logic runs as native Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.llm.corpus import deduplicate_by_id
from plumeline.llm.spans import redact_spans
from plumeline.operators.lineage import broadcast_if_small, materialize

# Maps each candidate kind to (regex, capture group of the value, minimum value length).
# The first three are always reported. A bare token is reported only if it is classified as live.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "bare": (
        r"(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])[A-Za-z0-9+_-]{20,}={0,2}",
        0,
        20,
    ),
}
HIGH_CONFIDENCE_KINDS = ("assign", "access", "hex")

# Words and character sequences commonly used in place of a real credential.
PLACEHOLDERS = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{5}|123456"
)

_MIN_DISTINCT_CHARACTERS = 8


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 5,
) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``secrets``, sorted by start and then kind.

    Each secret has a ``kind``, the ``start`` and ``end`` of the full match in code points, the
    number of ``repositories`` and ``owners`` with that value across ``docs``, and a ``verdict``:
    ``example`` for at least ``min_example_owners`` owners; ``live`` for a random-looking value with
    one owner; ``shared`` for one with a few owners; and ``weak`` for placeholders and plain words.
    ``owner`` and ``repository`` are column names. Repositories are scoped to their owner.

    Null and empty texts have no secrets, and long texts are not truncated. A null owner or
    repository counts as one distinct value. Rows with a null ID are dropped, and duplicate IDs are
    deduplicated by keeping the maximum text. Other columns are ignored. Empty input returns no rows.
    """
    texts = _select_texts_with_owners(docs, owner, repository)
    findings = texts.select("doc_id").join(
        _classify_secrets(texts, min_example_owners), "doc_id", "left"
    )
    return findings.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 5,
    mark: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace every secret reported by ``scan_secrets``, except examples, with ``mark``.

    Redacted rows get their new character count in ``length_column``. Other rows are unchanged.
    """
    classified = _classify_secrets(
        _select_texts_with_owners(docs, owner, repository), min_example_owners
    )
    spans_to_redact = F.filter("secrets", lambda secret: secret.verdict != "example")
    findings = materialize(classified.select("doc_id", spans_to_redact.alias("spans")))
    flagged_ids = broadcast_if_small(findings.select("doc_id"))

    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("doc"))
    redacted_doc = F.col("doc").withField(
        "text", redact_spans(F.col("doc.text"), F.col("spans"), mark)
    )
    redacted = (
        rows.join(flagged_ids, "doc_id", "semi")
        .join(findings, "doc_id")
        .select(redacted_doc.alias("doc"))
    )
    redacted = redacted.select("doc.*")
    if length_column in docs.columns:
        redacted = redacted.withColumn(length_column, F.length("text"))
    return redacted.union(rows.join(flagged_ids, "doc_id", "anti").select("doc.*"))


def _select_texts_with_owners(
    docs: DataFrame, owner: str, repository: str
) -> DataFrame:
    """Select texts with owner and repository hashes. A null flag keeps a null owner distinct."""
    owner_key = [F.col(owner).cast("string"), F.col(owner).isNull()]
    return deduplicate_by_id(docs).select(
        "doc_id",
        F.col("text").cast("string"),
        F.xxhash64(*owner_key).alias("owner"),
        F.xxhash64(*owner_key, repository).alias("repository"),
    )


def _classify_secrets(texts: DataFrame, min_example_owners: int) -> DataFrame:
    """Return ``doc_id`` and classified ``secrets`` for documents with at least one finding."""
    candidates = materialize(_candidates(texts))
    # Count distinct values in stages so that a very common digest is spread across tasks.
    digest_counts = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )
    verdict = (
        F.when(F.col("owners") >= min_example_owners, "example")
        .when(~F.col("looks_random"), "weak")
        .when(F.col("owners") == 1, "live")
        .otherwise("shared")
    )
    secret = F.struct(
        "kind", "start", "end", "repositories", "owners", "verdict"
    ).alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct("start", "order", secret)))
    return (
        candidates.join(materialize(digest_counts), "digest")
        .withColumn("verdict", verdict)
        .filter(
            F.col("kind").isin(*HIGH_CONFIDENCE_KINDS) | (F.col("verdict") == "live")
        )
        .groupBy("doc_id")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Return one row per match whose value is long enough, excluding nested bare tokens.

    Spark returns the matches and the text between them, so offsets are cumulative sums of lengths.
    """
    matches_by_kind = F.array(
        *(_extract_matches(kind, *rule) for kind, rule in PATTERNS.items())
    )
    id_columns = "doc_id", "owner", "repository"
    matches = texts.select(
        *id_columns, F.posexplode(matches_by_kind).alias("order", "matches")
    ).select(*id_columns, "order", F.posexplode("matches").alias("number", "match"))
    kind_window = Window.partitionBy("doc_id", "order").orderBy("number")
    end = F.sum(F.col("gap") + F.col("size")).over(kind_window)
    spans = (
        matches.select(*id_columns, "order", "number", "match.*")
        .repartition("doc_id")
        .withColumns({"end": end, "start": end - F.col("size")})
        .filter("long_enough")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "order")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "inside", F.coalesce(max_previous_end >= F.col("end"), F.lit(False))
        )
        .filter(F.col("kind").isin(*HIGH_CONFIDENCE_KINDS) | ~F.col("inside"))
        .select(*id_columns, "kind", "order", "start", "end", "digest", "looks_random")
    )


def _extract_matches(kind: str, pattern: str, group: int, min_length: int) -> Column:
    def build_match_struct(match: Column, preceding_text: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.lit(kind).alias("kind"),
            F.length(preceding_text).alias("gap"),
            F.length(match).alias("size"),
            (F.length(value) >= min_length).alias("long_enough"),
            F.unhex(F.sha2(value, 256)).alias("digest"),
            _looks_random(value).alias("looks_random"),
        )

    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    match_structs = F.zip_with(matches, F.split("text", pattern), build_match_struct)
    # Drop the trailing entry: the text after the last match has no match to pair with.
    return F.when(
        F.col("text").rlike(pattern), F.filter(match_structs, lambda m: m["size"] > 0)
    )


def _looks_random(value: Column) -> Column:
    """Check for enough distinct characters and letter/digit transitions, and no placeholder."""
    has_varied_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    transitions = F.regexp_count(value, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]"))
    return has_varied_chars & (transitions >= 2) & ~value.rlike(PLACEHOLDERS)
