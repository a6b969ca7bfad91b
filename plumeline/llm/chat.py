"""Conversion of multi-speaker dialogues into training examples, one per speaker's perspective."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.operators.lineage import materialize, with_column_once
from plumeline.operators.ranking import with_row_index

# The ChatML special tokens that delimit a message.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    narrator: str = "system",
    max_turns: int = 512,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant in the assistant role.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. Other
    speakers become named users, except the ``narrator``, who has the system role and no perspective.
    Output columns: ``conv_id``, ``part``, ``perspective``, ``messages`` (role, name, content), the
    ChatML ``text``, and its loss ``mask``: the code point spans of the participant's messages,
    each including its end token. Special tokens inside a message or name are escaped.

    Dialogues longer than ``max_turns`` are split into parts, each rendered for its own speakers.
    Each part is prefixed with all earlier narrator turns, in addition to its own turns, and the
    last part that has a participant also receives any trailing narrator turns.

    Null turn numbers sort last, and ties are broken by speaker and text. Duplicate rows are kept,
    null text becomes an empty message, and long texts are not truncated. A null or blank speaker
    becomes ``unknown``. Rows with a null ``conv_id`` are dropped, extra columns are ignored, and
    empty input gives empty output.
    """
    speaker_name = F.nullif(F.trim(F.col(speaker_col).cast("string")), F.lit(""))
    cleaned_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(speaker_name, F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("content"),
    )
    order_by = cleaned_turns.columns[1:]
    dialogues = (
        _split_long_dialogues(cleaned_turns, order_by, narrator, max_turns)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("turns"))
    )

    def to_message(turn: Column) -> Column:
        role = (
            F.when(turn.speaker == narrator, "system")
            .when(turn.speaker == F.col("perspective"), "assistant")
            .otherwise("user")
        )
        name = F.when(
            role == "user",
            F.regexp_replace(_escape_special_tokens(turn.speaker), r"\s", "_"),
        )
        content = _escape_special_tokens(turn.content)
        return F.struct(
            role.alias("role"), name.alias("name"), content.alias("content")
        )

    participants = F.array_remove(F.array_distinct("turns.speaker"), narrator)
    examples = dialogues.withColumn("perspective", F.explode(participants))
    examples = with_column_once(examples, "messages", F.transform("turns", to_message))
    text = F.array_join(F.transform("messages", _render_message), "")
    return examples.select(
        "conv_id",
        "part",
        "perspective",
        "messages",
        text.alias("text"),
        _build_loss_mask().alias("mask"),
    )


def _split_long_dialogues(
    turns: DataFrame, order_by: list[str], narrator: str, max_turns: int
) -> DataFrame:
    """Assign turns to parts. Only dialogues longer than ``max_turns`` need the global sort."""
    turn_counts = turns.groupBy("conv_id").count()
    long_dialogue_ids = materialize(
        turn_counts.filter(F.col("count") > max_turns).select("conv_id")
    )
    first_part = F.lit(0).cast("long")
    if long_dialogue_ids.count() == 0:
        return turns.withColumn("part", first_part)
    # Duplicate rows are interchangeable, so an arbitrary tiebreaker can spread them across partitions.
    long_dialogues = turns.join(long_dialogue_ids, "conv_id", "semi")
    long_dialogues = long_dialogues.withColumn("copy", F.monotonically_increasing_id())
    indexed = with_row_index(
        materialize(long_dialogues), ["conv_id", *order_by, "copy"], "position"
    )
    start_positions = materialize(
        indexed.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    part = F.expr(f"(position - first) DIV {max_turns}").alias("part")
    split_turns = materialize(
        indexed.join(start_positions, "conv_id").select(*turns.columns, part)
    )
    split_turns = _propagate_narration(split_turns, narrator)
    return split_turns.union(
        turns.join(long_dialogue_ids, "conv_id", "anti").withColumn("part", first_part)
    )


def _propagate_narration(turns: DataFrame, narrator: str) -> DataFrame:
    """Copy each narrator turn to its own and all later parts that have a participant.

    If there are none, the turn moves to the last part that has a participant.
    """
    participant_turns = turns.filter(F.col("speaker") != narrator)
    parts = participant_turns.select("conv_id", "part").distinct()
    parts = parts.join(
        parts.groupBy("conv_id").agg(F.max("part").alias("last")), "conv_id"
    )
    narrator_turns = turns.filter(F.col("speaker") == narrator).withColumnRenamed(
        "part", "own"
    )
    propagated = narrator_turns.join(parts, "conv_id").filter(
        F.col("part") >= F.least("own", "last")
    )
    return participant_turns.union(propagated.select(*turns.columns))


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def _render_header(message: Column) -> Column:
    return F.concat(
        F.lit(OPEN), F.concat_ws(" name=", message.role, message["name"]), F.lit("\n")
    )


def _render_message(message: Column) -> Column:
    return F.concat(_render_header(message), message.content, F.lit(f"{CLOSE}\n"))


def _build_loss_mask() -> Column:
    def make_accumulator(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def merge(acc: Column, message: Column) -> Column:
        start = acc.position + F.length(_render_header(message))
        end = start + F.length(message.content) + len(CLOSE)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return make_accumulator(
            end + 1,
            F.when(message.role == "assistant", updated_spans).otherwise(acc.spans),
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    return F.aggregate(
        "messages", make_accumulator(F.lit(0).cast("long"), empty_spans), merge
    )["spans"]
