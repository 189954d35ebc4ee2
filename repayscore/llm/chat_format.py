"""Format conversations for training from a declarative template.

A template names the control strings around a turn, the roles whose text is
learned, and the allowed order of roles as a finite-state machine. Each
conversation becomes text segments with a loss flag. Control strings inside
texts are escaped, so the formatted text can always be taken apart again.

Everything is built from column expressions: no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings (each begins with ``<|``), learned roles, and the role order.

    ``order`` maps a state to the roles that may follow; a role is also the
    state after it. ``final`` are the states in which a conversation may end.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    })
    final: tuple[str, ...] = ("assistant", "user")

    def __post_init__(self) -> None:
        if not (self.opening.startswith("<|") and self.closing.startswith("<|")):
            raise ValueError("control strings must begin with <|")


LINE_BREAK_IN_ROLE = "<|n|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more into those that already have some."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _valid_order(turns: Column, template: ChatTemplate) -> Column:
    """Run the role machine over the turns; a missing arc leads to the state null for good."""
    arcs = [F.lit(x) for state, roles in template.order.items() for role in roles for x in (f"{state}>{role}", role)]
    end = F.aggregate(turns, F.lit(""), lambda state, t: F.try_element_at(F.create_map(*arcs), F.concat(state, F.lit(">"), t["role"])))
    return F.coalesce(end.isin(*template.final), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss), valid_order.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number
    (null first), then by role and text, and repeated rows stay repeated turns.
    Null roles and texts are empty. Conversations in an order that the template
    does not allow are formatted too and marked, so that the caller decides.
    """
    t = template or ChatTemplate()
    own = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).alias("one"))
    grouped = own.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE_BREAK_IN_ROLE))
        return F.array(
            segment(F.concat(F.lit(t.opening), role, F.lit("\n")), F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*t.learned)),
            segment(F.lit(t.closing + "\n"), F.lit(False)),
        )

    return grouped.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"), _valid_order(F.col("turns"), t).alias("valid_order"))


def formatted_text() -> Column:
    """The whole training text of a formatted conversation."""
    return F.array_join(F.transform("segments", lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate | None = None) -> Column:
    """Take formatted text apart again: an array of (role, text)."""
    t = template or ChatTemplate()
    pieces = F.split(text, "\\Q" + t.opening + "\\E", -1)
    pieces = F.slice(pieces, F.lit(2), F.size(pieces))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring_index(F.substr(piece, F.length(role) + 2), t.closing, 1)
        return F.struct(unescape(F.replace(role, F.lit(LINE_BREAK_IN_ROLE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format all conversations, read them back from the text, and return digests of what was read.

    The digests show whether formatting lost anything: one over all roles and
    texts, one over the text that the loss mask covers.
    """
    formatted = format_conversations(turns, template).withColumn("formatted", formatted_text())
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", "valid_order", "formatted", read_turns(F.col("formatted"), template).alias("turns"), learned.alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order",
    )
