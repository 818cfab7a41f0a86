"""Chat formatting by perspective rotation.

A dialogue with n participants produces n training examples. In each, one participant takes the assistant role and is
the training target, while the others become named users.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions.values import bind_once, make_struct
from daybreak.llm.columns import text_or_empty, with_struct_fields
from daybreak.operators.partitioning import lookup_join
from daybreak.sources.storage import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters; `%s` is the user name placeholder. The loss mask includes `end` but not `separator`."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


CHAT_ML = ChatTemplate()


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = CHAT_ML,
    part_turns: int = 1024,
) -> DataFrame:
    """Render each conversation once per participant. `turns` must have `conv_id`, `turn`, `text` and `speaker_col`.

    Each output row has `conv_id`, `part`, the participant as `perspective`, the `messages` (turn, role, name, content,
    trained), the rendered `text`, and `loss_spans`: zero-based, end-exclusive code point ranges covering the
    participant's own messages and their end markers. Content is copied verbatim, so build loss masks from the spans
    rather than by searching for markers. Names are URL-encoded in the text so that they cannot break a message header.

    A conversation with more than `part_turns` distinct turns is split into consecutive chunks of that size, numbered
    from 0 in `part`. Each chunk is rendered for every participant in the conversation, with no spans for those who have
    no messages in it. System messages from earlier chunks are prepended, deduplicated by text and ordered by their
    latest occurrence.

    Duplicate rows are dropped. Ties on `turn` are broken by speaker and text, and null turns sort last. A null speaker
    becomes "unknown", and rows with a null `conv_id` form one conversation. The system is not a participant, so a
    system-only conversation has a null perspective and no spans. Other columns are ignored.
    """
    keyed_turns = turns.select(
        make_struct(conv_id=F.col("conv_id")).alias("conv"),
        make_struct(
            unnumbered=F.isnull("turn"),
            turn=F.col("turn"),
            speaker=F.coalesce(
                F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)
            ),
            content=text_or_empty(),
        ).alias("said"),
    )
    large_conversations = (
        keyed_turns.groupBy("conv").count().filter(F.col("count") > part_turns)
    )
    turns_with_count = lookup_join(
        keyed_turns,
        materialize(large_conversations, "large-conversations"),
        "conv",
        "said",
        "left",
    )
    # Small conversations always fit in a single chunk, so they skip the ranking step.
    unchunked = _collect_dialogues(
        turns_with_count.filter(F.isnull("count")), system_speaker
    )
    chunked = _collect_chunked_dialogues(
        turns_with_count.filter(F.isnotnull("count")), system_speaker, part_turns
    )
    perspectives = unchunked.unionByName(chunked).select(
        "conv.conv_id", "part", "dialogue", "perspective"
    )
    messages = F.transform(
        "dialogue",
        lambda turn: _build_message(turn, F.col("perspective"), system_speaker),
    )
    return with_struct_fields(
        perspectives, bind_once(messages, lambda msgs: _render_messages(msgs, template))
    ).drop("dialogue")


def _collect_dialogues(turns: DataFrame, system_speaker: str) -> DataFrame:
    """Collect each conversation into a single `dialogue` (part 0), with one row per `perspective`."""
    dialogues = turns.groupBy("conv").agg(
        F.sort_array(F.collect_set("said")).alias("dialogue")
    )
    participants = F.array_remove(F.array_distinct("dialogue.speaker"), system_speaker)
    return dialogues.select(
        "*", F.lit(0).alias("part"), F.explode_outer(participants).alias("perspective")
    )


def _collect_chunked_dialogues(
    turns: DataFrame, system_speaker: str, part_turns: int
) -> DataFrame:
    """Collect each chunk (`part`) into a `dialogue`, with one row per `perspective` in the full conversation."""
    part = F.floor(F.col("rank") / part_turns)
    last_part = F.floor((F.col("n_turns") - 1) / part_turns)
    ranked = _rank_turns(turns.select("conv", "said").distinct(), "conv")
    chunked_turns = ranked.select(
        "conv", "said", part.alias("part"), last_part.alias("last_part")
    )
    is_system = F.col("said.speaker") == system_speaker
    turns_with_carryover = chunked_turns.drop("last_part").unionByName(
        _get_carryover_turns(chunked_turns.filter(is_system))
    )
    dialogues = turns_with_carryover.groupBy("conv", "part").agg(
        F.sort_array(F.collect_list("said")).alias("dialogue")
    )
    participants = chunked_turns.filter(~is_system).select(
        "conv", F.col("said.speaker").alias("perspective"), "last_part"
    )
    all_parts = F.explode(F.sequence(F.lit(0), "last_part")).alias("part")
    return dialogues.join(
        participants.distinct().select("conv", "perspective", all_parts),
        ["conv", "part"],
        "left",
    )


def _get_carryover_turns(chunked_turns: DataFrame) -> DataFrame:
    """For each chunk (`part`), return the latest turn per distinct text across all earlier chunks."""
    latest_turns = chunked_turns.groupBy(
        "conv", "said.content", "part", "last_part"
    ).agg(F.max("said").alias("said"))
    end_part = F.coalesce(
        F.lead("part").over(Window.partitionBy("conv", "content").orderBy("part")),
        "last_part",
    )
    carryover_turns = latest_turns.withColumn("until", end_part).filter("part < until")
    return carryover_turns.select(
        "conv", "said", F.explode(F.sequence(F.col("part") + 1, "until")).alias("part")
    )


def _rank_turns(turns: DataFrame, group_col: str) -> DataFrame:
    """Add each turn's zero-based `rank` within its group and the group's `n_turns`. Turns must be distinct.

    A window function would shuffle an entire group into one task. Instead, groups are range-partitioned into sorted
    blocks, and the window runs only over the block sizes.
    """
    sorted_turns = turns.repartitionByRange(group_col, "said").sortWithinPartitions(
        group_col, "said"
    )
    block_key = make_struct(group=F.col(group_col), number=F.spark_partition_id())
    indexed_turns = materialize(
        sorted_turns.withColumns(
            {"block": block_key, "serial": F.monotonically_increasing_id()}
        ),
        "turns",
    )
    block_sizes = indexed_turns.groupBy("block").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    group_window = Window.partitionBy("block.group")
    rank_offset = (
        F.sum("size").over(group_window.orderBy("block.number"))
        - F.col("size")
        - F.col("first")
    )
    block_offsets = block_sizes.select(
        "block",
        rank_offset.alias("shift"),
        F.sum("size").over(group_window).alias("n_turns"),
    )
    turns_with_offset = lookup_join(
        indexed_turns, materialize(block_offsets, "turn-blocks"), "block", "serial"
    )
    return turns_with_offset.select(
        group_col, "said", (F.col("serial") + F.col("shift")).alias("rank"), "n_turns"
    )


def _build_message(turn: Column, perspective: Column, system_speaker: str) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(perspective)
    is_system = turn["speaker"] == system_speaker
    return make_struct(
        turn=turn["turn"],
        role=F.when(is_system, "system")
        .when(is_assistant, "assistant")
        .otherwise("user"),
        name=F.when(~is_system & ~is_assistant, turn["speaker"]),
        content=turn["content"],
        trained=is_assistant,
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_header(message: Column) -> Column:
        user_header = F.format_string(template.user, F.url_encode(message["name"]))
        non_user_header = F.when(message["trained"], template.assistant).otherwise(
            template.system
        )
        return F.when(message["role"] == "user", user_header).otherwise(non_user_header)

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(render_header(message))
        end = start + F.length(message["content"]) + len(template.end)
        extended_spans = F.array_append(acc["spans"], make_struct(start=start, end=end))
        spans = F.when(message["trained"], extended_spans).otherwise(acc["spans"])
        return make_struct(length=end + len(template.separator), spans=spans)

    suffix = F.lit(template.end + template.separator)
    text = F.array_join(
        F.transform(
            messages,
            lambda message: F.concat(
                render_header(message), message["content"], suffix
            ),
        ),
        "",
    )
    initial_state = make_struct(
        length=0, spans=F.array().cast("array<struct<start: int, end: int>>")
    )
    return make_struct(
        messages=messages,
        text=text,
        loss_spans=F.aggregate(messages, initial_state, accumulate_spans)["spans"],
    )
