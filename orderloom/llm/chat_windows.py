"""Formatting conversations as training windows within a token budget, with built-in functions only.

A prefix sum of turn tokens lays each conversation on an axis, which overlapping frames cover. A frame is
as long as the budget less the system turn, and overlaps the one before by the history allowance. Each
turn is new in the first frame that holds it whole, or else in a window of its own. No turn depends on
where the previous window ended, so even one huge conversation is laid out by many tasks.

A window repeats the system turn and as many whole earlier turns as the allowance and the budget admit.
Only new assistant texts lie under its loss mask, so every target is trained on exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.runtime import ensure_materialized, checkpoint_and_release
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import running_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# The two marks, the role and the two line breaks of a turn.
TEMPLATE_TOKENS = 5

_ROW_BYTES = 100
# Within a struct, a null id joins like any other.
_CONVERSATION = "struct(conv_id) AS conversation"
_IS_SYSTEM_PROMPT = "position = 1 AND role = 'system'"


def escape(text: Column) -> Column:
    """Put one more backslash between any ``<`` and ``|``, so that no control string is left. Nothing else changes."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", r"<$1")


def estimate_tokens(text: Column) -> Column:
    """A token for every four bytes, and at least one for every word."""
    words = F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1
    return F.greatest(F.ceil(F.octet_length(text) / 4), words)


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count: Callable[[Column], Column] = estimate_tokens,
    task_bytes: int = 8 << 20,
) -> DataFrame:
    """Format the rows (``conv_id``, ``turn``, ``role``, ``text``) as windows of at most ``budget`` tokens.

    A window has ``conv_id``, ``first_turn`` (the position of its first new turn, from 1), ``text``,
    ``loss_spans`` (``start`` from 0 and ``length``, in code points), ``n_repeated`` leading turns that an
    earlier window brought, ``n_tokens`` and ``over_budget``. ``count`` gives the tokens of a text; it may
    ignore its argument and name a column of exact counts. A conversation of up to ``task_bytes`` is shuffled
    once, and a larger one is summed in slices by many tasks; the windows are the same either way.

    Turns are never cut or dropped: one that cannot fit beside the system turn gets a window that is over
    budget. Only a system turn that opens its conversation is retained. A null text or role is empty, a null
    turn comes last, and all rows with a null ``conv_id`` are one conversation. Rows that tie on ``turn`` follow
    role and then text, and a repeated row is a repeated turn. Other columns are ignored, and an empty table
    gives no window.
    """
    if not 0 <= history < budget:
        raise ValueError(
            "The history allowance must be at least 0 and below the budget."
        )
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    tokens = F.greatest(count(text).cast("long"), F.lit(0)) + TEMPLATE_TOKENS
    rows = ensure_materialized(turns).select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        tokens.alias("tokens"),
    )

    sizes = rows.groupBy("conv_id").agg(
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes")
    )
    large = checkpoint_and_release(
        sizes.filter(F.col("bytes") > task_bytes).selectExpr(_CONVERSATION), "large"
    )
    if large.isEmpty():
        summed = [_add_cumulative_tokens(rows)]
    else:
        keyed = rows.selectExpr("*", _CONVERSATION)
        ordinary, huge = (
            lookup_join(keyed, large, "conversation", how)
            for how in ("left_anti", "left_semi")
        )
        summed = [_add_cumulative_tokens(ordinary), _add_cumulative_tokens_sliced(huge)]
    windows = union_all(
        _render_windows(_build_windows(part, budget, history)) for part in summed
    )
    return windows.withColumn("over_budget", F.col("n_tokens") > budget)


def parse_turns(text: Column) -> Column:
    """The (``role``, ``text``) of each turn of a formatted window, as they were before formatting."""

    def parse(turn: Column) -> Column:
        line_end = F.instr(turn, "\n")
        body = turn.substr(line_end + 1, F.length(turn) - line_end - len(TURN_END))
        return F.struct(
            F.url_decode(F.left(turn, line_end - 1)).alias("role"),
            unescape(body).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The texts under a window's loss mask, as they were before formatting."""
    return F.transform(
        loss_spans,
        lambda span: unescape(text.substr(span["start"] + 1, span["length"])),
    )


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _add_cumulative_tokens(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, the tokens ``through`` it, and its conversation's retained ``system`` turn."""
    so_far = (
        Window.partitionBy("conv_id")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    system = F.first(F.expr("if(role = 'system', struct(text, tokens), NULL)"))
    running = {"position": F.count("*"), "through": F.sum("tokens"), "system": system}
    return turns.withColumns(
        {name: value.over(so_far) for name, value in running.items()}
    )


def _add_cumulative_tokens_sliced(turns: DataFrame) -> DataFrame:
    """:func:`_sum_whole`, without any task holding a whole conversation."""
    summed = running_sums(
        turns,
        _turn_order(),
        {"position": F.lit(1), "through": F.col("tokens")},
        ["conversation"],
    )
    summed = checkpoint_and_release(summed, "turns")
    systems = summed.filter(_IS_SYSTEM_PROMPT).selectExpr(
        "conversation", "struct(text, tokens) AS system"
    )
    return lookup_join(
        summed, checkpoint_and_release(systems, "systems"), "conversation", "left"
    )


def _build_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """One row per window, with its ``parts`` in order: each turn, and whether it is ``new`` there."""
    # The axis starts after the system turn. Frame f is window 2f, and a turn that starts in it but fits no
    # frame is window 2f + 1.
    placed = turns.selectExpr(
        "*",
        f"greatest({budget} - coalesce(system.tokens, 0), 1) AS room",
        f"least({history}, room DIV 2) AS overlap",
        "room - overlap AS stride",
        "through - coalesce(system.tokens, 0) AS stop",
        "stop - tokens AS start",
        "greatest(start - overlap, 0) DIV stride AS first_frame",
        "greatest(stop - overlap - 1, 0) DIV stride AS last_frame",
        "CASE WHEN start <= 0 THEN 0 WHEN start >= last_frame * stride THEN 2 * last_frame"
        " ELSE 2 * first_frame + 1 END AS home",
    )
    # A turn can be history only to a window that begins in its first frame or the next, and not long after it.
    offered = placed.withColumn(
        "window", F.expr("explode(sequence(home, 2 * first_frame + 4))")
    ).filter(
        "window = home OR (tokens <= overlap AND start >= greatest(window DIV 2 * stride - overlap, 0))"
    )
    candidate = f"if({_IS_SYSTEM_PROMPT}, NULL, struct(position, window = home AS new, role, text, tokens, start))"
    windows = offered.groupBy("conv_id", "window", "room", "overlap").agg(
        F.expr("any_value(system) AS system"),
        F.expr(f"sort_array(collect_list({candidate})) AS candidates"),
        F.expr("min(start) FILTER (WHERE window = home) AS opens"),
        F.expr("max(stop) FILTER (WHERE window = home) AS closes"),
    )
    chosen = "filter(candidates, turn -> turn.new OR turn.start >= greatest(opens - overlap, closes - room))"
    system = "struct(1L AS position, window = 0 AS new, 'system' AS role, system.text, system.tokens, 0L AS start)"
    parts = f"if(system IS NULL, {chosen}, array_prepend({chosen}, {system})) AS parts"
    return windows.filter("opens IS NOT NULL").selectExpr("conv_id", parts)


def _render_windows(windows: DataFrame) -> DataFrame:
    """Join each window's parts in the template, noting where the texts of its new assistant turns come to lie."""

    def in_template(part: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(part["role"]), F.lit("\n")).alias(
                "opening"
            ),
            escape(part["text"]).alias("body"),
            (part["new"] & (part["role"] == "assistant")).alias("target"),
        )

    loss_spans = f"""aggregate(
        turns,
        struct(0 AS at, CAST(array() AS array<struct<start: int, length: int>>) AS spans),
        (done, turn) -> struct(
            done.at + length(turn.opening) + length(turn.body) + {len(TURN_END)} AS at,
            if(turn.target,
                array_append(done.spans, struct(done.at + length(turn.opening) AS start, length(turn.body) AS length)),
                done.spans) AS spans),
        done -> done.spans)"""
    pieces = F.transform(
        "turns", lambda turn: F.concat(turn["opening"], turn["body"], F.lit(TURN_END))
    )
    return windows.withColumn("turns", F.transform("parts", in_template)).select(
        "conv_id",
        F.expr("filter(parts, part -> part.new)[0].position AS first_turn"),
        F.array_join(pieces, "").alias("text"),
        F.expr(f"{loss_spans} AS loss_spans"),
        F.expr("size(filter(parts, part -> NOT part.new)) AS n_repeated"),
        F.expr(
            "aggregate(parts.tokens, 0L, (total, tokens) -> total + tokens) AS n_tokens"
        ),
    )
