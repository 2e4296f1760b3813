r"""Format conversations as training windows that fit a token budget.

Each turn is rendered as `### role: text</turn>` followed by a newline. To prevent marker injection, the following are
backslash-escaped in roles and texts: every backslash, any `#` that follows another `#`, and the slash in `</turn>`.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice
from operator import add, attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import (
    Batches,
    rows_to_columns,
    batches_to_rows,
    get_list_lengths,
    map_batches,
    slice_text_batches,
)
from cohortflow.llm.bpe import SLICE_BYTES, encoder_for
from cohortflow.llm.columns import sanitize_text
from cohortflow.llm.vocabulary import broadcast_file
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.workspace import materialize_and_release

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

_CONTROL = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(rf"{OPEN}((?:[^\\:]|\\.)*){AFTER_ROLE}(.*?){CLOSE}", re.DOTALL)

_WINDOWS_SCHEMA = """
    window long, is_whole boolean, text string, n_tokens long, repeated_turns int,
    loss_spans array<struct<start: int, end: int>>
"""
_TOKEN_COUNTS_SCHEMA = "position long, is_system boolean, tokens long"
_ASSIGNMENTS_SCHEMA = "position long, window long, is_repeated boolean"
_CONTENTS_SCHEMA = """
    window long, is_whole boolean, turns binary, target binary,
    n_turns long, loss_chars long, formatted_chars long
"""
_DIGESTS_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long
"""


@dataclass(frozen=True)
class WindowSettings:
    """Size limits for training windows.

    A window holds up to `max_tokens` and repeats up to `history_turns` earlier turns, totaling at most
    `history_tokens`. Conversations with more than `turns_per_task` turns are tokenized and formatted across multiple
    tasks, which does not affect window contents.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    turns_per_task: int = 1024

    def __post_init__(self):
        if min(self.max_tokens, self.turns_per_task) < 1 or self.history_turns < 0:
            raise ValueError("sizes must be positive")


class _Turn(NamedTuple):
    text: str
    role: str
    tokens: int
    is_repeated: bool | None = None
    position: int | None = None


def format_windows(
    turns: DataFrame, ranks_path: str, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Format `conv_id`, `turn`, `role` and `text` rows as windows of whole turns, with a zero-based `window` index.

    Each window's `text` starts with `repeated_turns` context turns: the conversation's first system turn and recent
    history. `loss_spans` holds the code point ranges of the non-repeated assistant texts, so each is a training target
    exactly once. Turns are never truncated: one that doesn't fit alongside the system turn gets a window whose
    `n_tokens` exceeds the budget. Windows are split only on token counts. `is_whole` marks a window that is known to
    be the only one in its conversation.

    Null roles and texts are treated as empty. Turns are sorted by number (nulls last), then by role and text.
    Duplicate rows are kept as separate turns, and rows with a null `conv_id` form one conversation. Empty input gives
    empty output. Other columns are ignored.
    """
    ranks = broadcast_file(turns.sparkSession, ranks_path)

    def add_token_counts(batches: Batches) -> Iterator[tuple]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, _ = encoder_for(ranks.value).encode(batch["text"])
            yield from zip(*batch.to_pydict().values(), get_list_lengths(ids).tolist())

    def generate_windows(batches: Batches) -> Iterator[tuple]:
        for (conv_id, assigned_window), rows in groupby(
            add_token_counts(batches), itemgetter(0, 1)
        ):
            group_turns = (
                _Turn(text, role, tokens, is_repeated)
                for _, _, text, role, is_repeated, tokens in rows
            )
            if assigned_window is None:
                windows = _split_into_windows(group_turns, settings)
                first_windows = list(islice(windows, 2))
                for window_idx, window_turns in enumerate(
                    chain(first_windows, windows)
                ):
                    yield conv_id, window_idx, len(first_windows) == 1, *_build_window(
                        *window_turns
                    )
            else:
                window_turns = {
                    is_repeated: list(group)
                    for is_repeated, group in groupby(
                        group_turns, attrgetter("is_repeated")
                    )
                }
                yield conv_id, assigned_window, False, *_build_window(
                    window_turns.get(True, []), window_turns[False]
                )

    # Wrap the key in a struct so that rows with a null conv_id are counted and joined like any others.
    turns_df = turns.select(
        "conv_id",
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    turn_counts_df = turns_df.groupBy(F.struct("conv_id").alias("long")).count()
    long_ids_df = broadcast_if_small(
        turn_counts_df.where(F.col("count") > settings.turns_per_task)
    )
    short_df, long_df = (
        turns_df.join(long_ids_df, F.struct("conv_id") == F.col("long"), how)
        for how in ("anti", "semi")
    )
    sorted_df = (
        short_df.unionByName(
            _assign_turns_to_windows(long_df, add_token_counts, settings),
            allowMissingColumns=True,
        )
        .repartition("conv_id", "window")
        .sortWithinPartitions("conv_id", "window", "position", *_turn_sort_order())
        .select(
            "conv_id", "window", _render_turn().alias("text"), "role", "is_repeated"
        )
    )
    return map_batches(
        sorted_df,
        lambda batches: rows_to_columns(generate_windows(batches)),
        _schema_with_conv_id(turns, _WINDOWS_SCHEMA),
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into unescaped (role, text) pairs."""
    return [
        (_unescape(role), _unescape(content)) for role, content in _TURN.findall(text)
    ]


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute each conversation's checksums from its windows, to verify that formatting lost or duplicated nothing.

    `turns_sha256` covers the role and text of every turn, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text in the loss spans. The input must contain each window from `format_windows` exactly once,
    in any order. Empty input gives empty output, and other columns are ignored.

    Windows are parsed map-side. A window that holds a whole conversation is also hashed map-side, so its text is not
    shuffled. Hashing is inherently sequential, so the parsed bytes of a longer conversation stream through a single
    task, which only hashes them, one batch at a time.
    """
    parsed_df = map_batches(
        windows.select(
            "conv_id", "window", "is_whole", "text", "repeated_turns", "loss_spans"
        ),
        lambda batches: rows_to_columns(_extract_window_contents(batches)),
        _schema_with_conv_id(windows, _CONTENTS_SCHEMA),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window"
    )
    return map_batches(
        sorted_df,
        lambda batches: rows_to_columns(_compute_digests(batches)),
        _schema_with_conv_id(windows, _DIGESTS_SCHEMA),
    )


def _extract_window_contents(batches: Batches) -> Iterator[tuple]:
    """Yield each window's new turns and target text as bytes, or as digests if it holds a whole conversation."""
    for *keys, is_whole, text, repeated_turns, spans in batches_to_rows(batches):
        new_turns = parse_turns(text)[repeated_turns:]
        target = "".join(_unescape(text[span["start"] : span["end"]]) for span in spans)
        payloads = [
            "".join(f"{role}\n{content}\n" for role, content in new_turns).encode(),
            target.encode(),
        ]
        if is_whole:
            payloads = [hashlib.sha256(payload).digest() for payload in payloads]
        yield *keys, is_whole, *payloads, len(new_turns), len(target), len(text)


def _compute_digests(batches: Batches) -> Iterator[tuple]:
    for conv_id, rows in groupby(batches_to_rows(batches), itemgetter(0)):
        turns_hasher = hashlib.sha256()
        target_hasher = hashlib.sha256()
        totals = [0, 0, 0, 0]
        for _, _, is_whole, turns, target, *counts in rows:
            turns_hasher.update(turns)
            target_hasher.update(target)
            totals = list(map(add, totals, [*counts, 1]))
        if not is_whole:
            turns = turns_hasher.digest()
            target = target_hasher.digest()
        n_turns, loss_chars, formatted_chars, n_windows = totals
        yield conv_id, n_turns, turns.hex(), loss_chars, target.hex(), formatted_chars, n_windows


def _turn_sort_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _assign_turns_to_windows(
    turns_df: DataFrame,
    add_token_counts: Callable[[Batches], Iterator[tuple]],
    settings: WindowSettings,
) -> DataFrame:
    """Assign the turns of long conversations to windows, returning one row per turn and `window`, with its `position`.

    Sorting and token counting are distributed. Each window boundary depends on the previous one, so a conversation's
    token counts (but not its text) then stream through a single task.
    """

    def assign_windows(batches: Batches) -> Iterator[tuple]:
        for _, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            turns = (
                _Turn("", SYSTEM * is_system, tokens, position=position)
                for _, position, is_system, tokens in rows
            )
            for window_idx, (repeated_turns, new_turns) in enumerate(
                _split_into_windows(turns, settings)
            ):
                yield from (
                    (turn.position, window_idx, i < len(repeated_turns))
                    for i, turn in enumerate(repeated_turns + new_turns)
                )

    def count_tokens(batches: Batches) -> Iterator[tuple]:
        return (
            (*metadata, tokens) for *metadata, _, tokens in add_token_counts(batches)
        )

    sorted_df = turns_df.orderBy("conv_id", *_turn_sort_order()).withColumn(
        "position", F.monotonically_increasing_id()
    )
    indexed_df = materialize_and_release(sorted_df)
    texts_df = indexed_df.select(
        "conv_id", "position", F.col("role") == SYSTEM, _render_turn().alias("text")
    )
    counts_df = map_batches(
        texts_df,
        lambda batches: rows_to_columns(count_tokens(batches)),
        _schema_with_conv_id(turns_df, _TOKEN_COUNTS_SCHEMA),
    )
    partitioned_df = counts_df.repartition("conv_id").sortWithinPartitions("position")
    assignments_df = map_batches(
        partitioned_df,
        lambda batches: rows_to_columns(assign_windows(batches)),
        _ASSIGNMENTS_SCHEMA,
    )
    return indexed_df.join(assignments_df, "position")


def _render_turn() -> Column:
    role = F.regexp_replace("role", f"{_CONTROL}|:", r"\\$0")
    text = F.regexp_replace("text", _CONTROL, r"\\$0")
    return F.concat(F.lit(OPEN), role, F.lit(AFTER_ROLE), text, F.lit(CLOSE))


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _split_into_windows(
    stream: Iterator[_Turn], settings: WindowSettings
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the repeated and new turns of each window, using binary search over prefix sums of token counts.

    Only the history and about one token budget of lookahead are held in memory at a time.
    """
    system_prompt, history, lookahead = [], [], []
    while True:
        lookahead_tokens = sum(turn.tokens for turn in lookahead)
        while lookahead_tokens <= settings.max_tokens and (turn := next(stream, None)):
            lookahead.append(turn)
            lookahead_tokens += turn.tokens
        if not lookahead:
            return
        turns, start = history + lookahead, len(history)
        prefix_sums = list(accumulate((turn.tokens for turn in turns), initial=0))
        budget = settings.max_tokens - sum(turn.tokens for turn in system_prompt)
        history_budget = min(settings.history_tokens, budget - lookahead[0].tokens)
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, 0, start
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + budget) - 1,
        )
        yield system_prompt + turns[history_start:start], turns[start:end]

        next_history_start = end - settings.history_turns
        if not system_prompt and (
            system_indices := [i for i in range(start, end) if turns[i].role == SYSTEM]
        ):
            system_prompt, next_history_start = [turns[system_indices[0]]], max(
                next_history_start, system_indices[0] + 1
            )
        history, lookahead = turns[max(next_history_start, 0) : end], turns[end:]


def _build_window(repeated_turns: list[_Turn], new_turns: list[_Turn]) -> tuple:
    turns = repeated_turns + new_turns
    offsets = list(accumulate((len(turn.text) for turn in turns), initial=0))
    loss_spans = [
        (offsets[i] + len(OPEN + ASSISTANT + AFTER_ROLE), offsets[i + 1] - len(CLOSE))
        for i, turn in enumerate(new_turns, len(repeated_turns))
        if turn.role == ASSISTANT
    ]
    return (
        "".join(turn.text for turn in turns),
        sum(turn.tokens for turn in turns),
        len(repeated_turns),
        loss_spans,
    )


def _schema_with_conv_id(df: DataFrame, columns_ddl: str) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {columns_ddl}"
