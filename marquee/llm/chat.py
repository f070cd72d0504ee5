"""Rendering conversations as training text that reads back exactly, in native column expressions.

A turn is written as ``### role: text`` and closed by a line ``</turn>``. A message may hold these
control strings itself, so the format is checked by a round trip: the rendered text is parsed again
and each recovered turn is compared with its source. A turn that does not come back as it was is
escaped (a backslash before every backslash and control string) and the conversation is rendered
again; escaped turns always come back. Most messages need no escape and stay readable.

Defined cases: null roles and texts read as empty; turns with the same number are ordered by role
and text, and repeated rows are kept; rows with a null conversation id form one conversation. A
rendered conversation is one string, so its size is bounded by what one value can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import bind, whole

OPEN, CLOSE = "### ", "\n</turn>\n"
_CONTROL = r"(\\|###|</turn>)"
_ESCAPED = r"\\(\\|###|</turn>)"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _role_label(role: Column) -> Column:
    """The role as one word without colon or line break, reversible."""
    out = role
    for char, code in (("%", "%25"), (":", "%3A"), ("\n", "%0A"), ("<", "%3C")):
        out = F.replace(out, F.lit(char), F.lit(code))
    return out


def _role_of(label: Column) -> Column:
    out = label
    for char, code in (("<", "%3C"), ("\n", "%0A"), (":", "%3A"), ("%", "%25")):
        out = F.replace(out, F.lit(code), F.lit(char))
    return out


def render_turn(role: Column, body: Column) -> Column:
    return F.concat(F.lit(OPEN), _role_label(role), F.lit(": "), body, F.lit(CLOSE))


def parse_turns(rendered: Column) -> Column:
    """The turns of a rendered conversation as ``(role, text, at, body)``.

    ``body`` is the text as written and ``at`` its first character's place (from 1). The grammar is
    deterministic: a turn ends at the first closing line, its role at the first colon.
    """
    blocks = F.split(rendered, CLOSE, -1)
    # Splitting leaves an empty rest after the last closing line.
    filled = F.slice(blocks, 1, F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        colon = F.instr(block, ": ")
        body = F.substring(block, colon + 2, F.length(block))
        return F.struct(
            _role_of(F.substring(block, F.lit(len(OPEN) + 1), colon - len(OPEN) - 1)).alias("role"),
            unescape_text(body).alias("text"),
            (colon + 1).alias("lead"),
            body.alias("body"),
            F.length(block).alias("width"),
        )

    return F.transform(filled, turn)


def _returns(turn: Column) -> Column:
    """True when a turn comes back from its own rendering as exactly one equal turn."""
    parsed = parse_turns(render_turn(turn.role, turn.text))
    return bind(parsed, lambda p: (F.size(p) == 1) & (F.get(p, F.lit(0)).text == turn.text)
                & (F.get(p, F.lit(0)).role == turn.role))


def format_conversations(rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One rendered text per conversation.

    Returns ``<conv>, formatted, turns, loss_spans, exact``: ``turns`` are the turns read back from
    ``formatted``, ``loss_spans`` the ``(start, length)`` character spans (from 1) of assistant
    texts in it, and ``exact`` tells that the turns read back equal the source.
    """
    item = F.struct(F.col(turn).alias("turn"), whole(F.col(role)).alias("role"), whole(F.col(text)).alias("text"))
    source = rows.groupBy(conv).agg(F.sort_array(F.collect_list(item)).alias("_source"))
    rendered = source.withColumn("formatted", F.array_join(F.transform("_source", lambda t: render_turn(
        t.role, F.when(_returns(t), t.text).otherwise(escape_text(t.text)))), ""))
    parsed = rendered.withColumn("_parsed", parse_turns(F.col("formatted")))
    # Each turn starts where the widths before it end.
    spans = F.aggregate(
        "_parsed",
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda a, t: F.struct(
            (a.end + t.width + len(CLOSE)).alias("end"),
            F.when(t.role == "assistant", F.concat(a.spans, F.array(F.struct(
                (a.end + t.lead + 1).alias("start"), F.length(t.body).alias("length"))))).otherwise(a.spans).alias("spans")),
        lambda a: a.spans,
    )
    both = lambda turns: F.transform(turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return parsed.select(
        conv, "formatted", both(F.col("_parsed")).alias("turns"), spans.alias("loss_spans"),
        (both(F.col("_parsed")) == both(F.col("_source"))).alias("exact"),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """Everything under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescape_text(F.substring(formatted, s.start, s.length))), "")


def conversation_digests(formatted: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what a rendered table holds, to compare it with other renderings."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    under = formatted.withColumn("_loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    return under.select(
        conv, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "exact",
    )
