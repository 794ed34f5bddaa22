"""Conversations as training texts of limited length.

Turns are written with marks around them. A conversation that is longer than
the token budget becomes several windows: running token counts decide which
turns each window adds, so windows begin and end between turns and every turn
is added once. Later windows repeat the system turn and a little of what was
said before; what repeats is never a training target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.llm.turns import numbered_turns
from subscription_warehouse.operators import running_totals
from subscription_warehouse.session import ensure_checkpoint_dir

# How each role's turns begin and end; a turn of any other role names it.
MARKS = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
_OTHER = ("[ROLE]", "[/ROLE]", "</s>")

# A control string; in a text it gets a backslash after its first character, or one more than it has.
_CONTROL = r"(/?(?:SYSTEM_PROMPT\]|INST\]|ROLE\]|s>))"
_TURN = (r"(?s)\[SYSTEM_PROMPT\].*?\[/SYSTEM_PROMPT\]|\[INST\].*?\[/INST\]|\[ROLE\].*?\[/ROLE\].*?</s>|.*?</s>")


def escaped(text: Column) -> Column:
    """Text in which no control string occurs; ``unescaped`` turns it back."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, "$1$2$3")


def _opening(role: Column) -> Column:
    out = F.concat(F.lit(_OTHER[0]), escaped(role), F.lit(_OTHER[1]))
    for name, (begin, _) in MARKS.items():
        out = F.when(role == name, F.lit(begin)).otherwise(out)
    return out


def _closing(role: Column) -> Column:
    out = F.lit(_OTHER[2])
    for name, (_, end) in MARKS.items():
        out = F.when(role == name, F.lit(end)).otherwise(out)
    return out


def format_conversations(turns: DataFrame, count_tokens: Callable[[Column], Column], budget: int = 2048,
                         history: int = 256, **options) -> DataFrame:
    """Training texts of ``turns`` (conv_id, turn, role, text), one row per window.

    Returns conv_id, window (a number that grows along the conversation), text,
    n_repeated and n_new (turns in it), n_tokens, and loss: the spans (begin, end)
    of ``text`` to learn, in code points. These are the texts of the assistant's new turns.

    ``count_tokens`` gives the tokens of a text column. A window has at most
    ``budget`` tokens, unless the system turn and one turn alone exceed it: turns
    are never cut. Up to ``history`` tokens of earlier turns are repeated, if as many
    are left for new turns. A system turn counts as such at the start of a
    conversation. See ``numbered_turns`` for nulls and ties.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    opening, closing = _opening(F.col("role")), _closing(F.col("role"))
    written = numbered_turns(turns, **options).select(
        "conv_id", "position", "role", F.char_length(opening).alias("head"), F.char_length(closing).alias("tail"),
        F.concat(opening, escaped(F.col("text")), closing).alias("written"))
    counted = written.withColumn("tokens", count_tokens(F.col("written")).cast("long")).checkpoint()
    leads = (F.col("position") == 0) & (F.col("role") == "system")
    systems = counted.where(leads)
    # The system turn is in every window, so the room for others is what it leaves over.
    own = counted.join(systems.select("conv_id", F.col("tokens").alias("system_tokens")), "conv_id", "left")
    left = F.greatest(F.lit(budget) - F.coalesce("system_tokens", F.lit(0)), F.lit(1))
    repeats = F.when(left >= 2 * history, F.lit(history)).otherwise(0)
    own = own.withColumns({"repeats": repeats, "room": left - repeats,
                           "size": F.when(leads, F.lit(0).cast("long")).otherwise(F.col("tokens"))})
    placed = running_totals(own, "conv_id", "position", {"start": ("sum", F.col("size"))}, **options)
    start = F.coalesce("start", F.lit(0).cast("long"))
    first, last = F.floor(start / F.col("room")), F.floor((start + F.greatest("size", F.lit(1)) - 1) / F.col("room"))
    # Each stretch of ``room`` tokens has a window for the turns inside it and one for the turn that crosses its end.
    placed = placed.withColumns({"start": start, "stretch": first.cast("long"),
                                 "window": (2 * first + (first < last).cast("int")).cast("long")}).checkpoint()
    later = (placed.groupBy("conv_id", "stretch", "window")
             .agg(F.min("position").alias("begins"), F.min("start").alias("begins_at")).where("begins > 0"))
    # What a window repeats starts in its own stretch or in the one before.
    reach = (placed.where(~leads & (F.col("repeats") > 0)).drop("window")
             .withColumn("stretch", F.explode(F.array("stretch", F.col("stretch") + 1))))
    repeated = (reach.join(later, ["conv_id", "stretch"])
                .where((F.col("position") < F.col("begins")) & (F.col("begins_at") - F.col("start") <= F.col("repeats"))))
    system = systems.join(later.select("conv_id", "window"), "conv_id")
    columns = ["conv_id", "window", "position", "role", "head", "tail", "written", "tokens"]
    rows = (placed.select(*columns, F.lit(True).alias("new"))
            .unionByName(repeated.select(*columns, F.lit(False).alias("new")))
            .unionByName(system.select(*columns, F.lit(False).alias("new"))))
    turn = F.struct("position", "new", "role", "head", "tail", "written", "tokens")
    windows = rows.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def grown(state: Column, t: Column) -> Column:
        length = F.char_length(t["written"])
        span = F.struct((state["at"] + t["head"]).alias("begin"), (state["at"] + length - t["tail"]).alias("end"))
        learnt = t["new"] & (t["role"] == "assistant")
        return F.struct((state["at"] + length).alias("at"),
                        F.when(learnt, F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("loss"))
    return windows.select(
        "conv_id", "window", F.array_join("turns.written", "").alias("text"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"),
        F.size(F.filter("turns", lambda t: t["new"])).alias("n_new"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"),
        F.aggregate("turns", none, grown)["loss"].alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a window's text holds, as they were before formatting."""
    def parsed(turn: Column) -> Column:
        role = F.regexp_extract(turn, r"(?s)^\[ROLE\](.*?)\[/ROLE\]", 1)
        named = F.struct(unescaped(role).alias("role"), unescaped(F.substring(
            turn, F.char_length(role) + len("[ROLE][/ROLE]") + 1,
            F.char_length(turn) - F.char_length(role) - len("[ROLE][/ROLE]</s>"))).alias("text"))
        assistant = F.struct(F.lit("assistant").alias("role"),
                             unescaped(F.substring(turn, F.lit(1), F.char_length(turn) - len("</s>"))).alias("text"))
        out = F.when(turn.startswith(_OTHER[0]), named).otherwise(assistant)
        for name in ("system", "user"):
            begin, end = MARKS[name]
            inner = F.substring(turn, F.lit(len(begin) + 1), F.char_length(turn) - len(begin + end))
            out = F.when(turn.startswith(begin), F.struct(F.lit(name).alias("role"), unescaped(inner).alias("text"))).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), parsed)


def learnt_texts(text: Column, loss: Column) -> Column:
    """The texts under a window's loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescaped(F.substring(text, s["begin"] + 1, s["end"] - s["begin"])))
