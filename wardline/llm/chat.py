"""Chat transcripts rebuilt from an event log and rendered as training text.

A chat service logs events, not transcripts: a message starts, streamed deltas
add to it, an edit replaces its text, a regeneration throws its text away and
streams anew. :func:`fold_events` replays the events of each message in order,
and :func:`render` writes each conversation as one text, marking turns with
control strings and the assistant's words with a loss flag.

Control strings inside texts are escaped, so a text can never open or close a
turn, and :func:`unescape` gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` with a backslash more in each ``<|``, ``<\\|``, ``<\\\\|``, ..., so no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def fold_events(events: DataFrame) -> DataFrame:
    """Messages from ``events`` (conv_id, message, seq, kind, role, text), as (conv_id, message, part, role, text).

    ``kind`` is ``message`` (a message starts, with text), ``delta`` (text is
    added), ``edit`` (text replaces all so far) or ``regenerate`` (all so far
    goes; text, if any, starts anew). Events apply in order of ``seq``; ties
    apply in order of role, kind and text. A second ``message`` event under
    the same number is a message of its own, told apart by ``part``. Events
    before the first ``message`` event of their number belong to it. Null texts
    and roles are empty; other kinds change nothing. Null ids group like any value.
    """
    ordered = F.array_sort(F.collect_list(F.struct("seq", "starts", "role", "kind", "text")))
    groups = (
        events.select(
            "conv_id",
            "message",
            "seq",
            (F.col("kind") != "message").alias("starts"),
            *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "kind", "text")),
        )
        .where(F.col("kind").isin("message", "delta", "edit", "regenerate"))
        .groupBy("conv_id", "message")
        .agg(ordered.alias("events"))
    )
    first = F.expr("array_position(transform(events, e -> e.kind), 'message')")
    places = F.sequence(F.lit(1), F.size("events"))
    starts = F.filter(places, lambda i: (i == 1) | ((F.element_at("events", i)["kind"] == "message") & (i > F.col("first"))))
    cut = groups.withColumn("first", first).withColumn("starts", starts)
    until = lambda k: F.coalesce(F.get("starts", k + 1), F.size("events") + 1)
    parts = F.transform("starts", lambda start, k: F.slice("events", start, until(k) - start))
    own = cut.select("conv_id", "message", F.posexplode(parts).alias("part", "events"))
    texts = F.transform("events", lambda e: e["text"])
    # What counts starts at the last event that throws away what came before.
    reset = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1)))
    role = F.array_max(F.transform("events", lambda e: F.when(e["kind"] == "message", e["role"])))
    return own.select(
        "conv_id",
        "message",
        "part",
        F.coalesce(role, F.element_at("events", 1)["role"]).alias("role"),
        F.array_join(F.slice(texts, reset, F.size(texts)), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row (conv_id, segments, text) for each conversation of (conv_id, message, part, role, text).

    ``segments`` is the rendered text in pieces (text, loss): a model is
    trained on those with ``loss``, the assistant's words, and on no control
    string. ``text`` is all pieces joined. A conversation is one training
    text, so it has to fit one row.
    """
    turn = F.struct("message", "part", "role", "text")
    opened = lambda t: F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.flatten(
        F.transform(
            F.array_sort(F.collect_list(turn)),
            lambda t: F.array(
                piece(opened(t), F.lit(False)),
                piece(escape(t["text"]), t["role"] == "assistant"),
                piece(F.lit(END), F.lit(False)),
            ),
        )
    )
    rendered = messages.groupBy("conv_id").agg(pieces.alias("segments"))
    return rendered.withColumn("text", F.array_join(F.col("segments.text"), ""))


def parse_turns(text: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    opened = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")
    return F.transform(
        opened,
        lambda part: F.struct(
            _unescape_role(F.substring_index(part, "\n", 1)).alias("role"),
            unescape(F.regexp_extract(part, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def conversation_digest(rendered: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what a rendered conversation holds, read back from it."""
    turns = rendered.select("conv_id", "text", "segments", parse_turns(F.col("text")).alias("turns"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.filter("segments", lambda s: s["loss"])
    loss = F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def table_events(conversations: DataFrame) -> DataFrame:
    """The rows of a transcript table (conv_id, turn, role, text) as events: each starts a message."""
    return conversations.select(
        "conv_id",
        F.col("turn").alias("message"),
        F.col("turn").alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
