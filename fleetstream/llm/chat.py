"""Chat transcripts from event logs.

A log holds the events of many conversations: a message begins with its role, its text arrives in
deltas, is replaced by edits or started over by a regeneration. The events of one message are
folded in order of ``seq`` into its final text; the messages of a conversation are then rendered
with a template that marks turns, with the spans that a language model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_OPEN, ROLE_CLOSE, TURN_END = "<|role:", "|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string of the template can occur; ``unescape`` gives it back."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("&lt;|")), F.lit("|>"), F.lit("|&gt;"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (``conv_id``, ``message``, ``role``, ``text``) of an event log.

    ``events`` has ``conv_id``, ``message`` (its order in the conversation), ``seq``, ``kind``,
    ``role`` and ``text``. Kinds are ``begin``, ``delta`` (adds text), ``edit`` (replaces all text so
    far) and ``regenerate`` (drops it). The last role that an event names holds. Null text is empty;
    a message without a role has an empty one; repeated events with the same ``seq`` count once.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = F.sort_array(F.collect_set(event))
    grouped = events.groupBy("conv_id", "message").agg(log.alias("log"))
    resets = F.filter("log", lambda e: e["kind"].isin("edit", "regenerate"))
    since = F.array_max(F.transform(resets, lambda e: e["seq"]))
    live = F.filter("log", lambda e: (since.isNull() | (e["seq"] >= since)) & (e["kind"] != "regenerate"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return grouped.select(
        "conv_id", "message", F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    The spans are the (start, end) code points of ``formatted`` that hold the texts of
    ``trained_role``, in order. An empty table gives an empty result.
    """
    head = F.concat(F.lit(ROLE_OPEN), escape(F.col("role")), F.lit(ROLE_CLOSE))
    turns = messages.select("conv_id", "message", (F.col("role") == trained_role).alias("trained"), head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    placed = turns.select("conv_id", "message", "turn", "trained", start.alias("start"), (start + F.length("body")).alias("end"))
    in_order = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "turn", "trained", "start", "end"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return in_order.select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation, as they were before escaping."""
    parts = F.split(formatted, r"<\|end\|>")
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, ROLE_CLOSE, 1)
        role = F.substr(head, F.lit(len(ROLE_OPEN) + 1))
        text = F.substr(part, F.length(head) + len(ROLE_CLOSE) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    pieces = F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(pieces, "")


def digests(rendered: DataFrame) -> DataFrame:
    """Counts and hashes of each rendered conversation, all read back from the rendered text."""
    turns = read_turns(F.col("formatted"))
    flat = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = trained_text(F.col("formatted"), F.col("loss_spans"))
    return rendered.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(flat.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
