"""Chat formatting with a checked grammar round trip.

A turn is rendered as ``### role: text</turn>`` and a newline. The parser cuts
a rendered conversation at the marks ``### `` and ``</turn>``. A turn is first
rendered as it is and parsed again; where the parser does not give back the
same role and text, its conflicting strings are quoted and it is rendered anew.

Quoting adds one backslash inside a mark (``#\\## ``, ``<\\/turn>``, and ``:\\ ``
in roles); a string that already looks quoted gets one more, and parsing takes
one away. So quoting is exactly reversible, texts without marks stay untouched,
and one pass of quoting always settles a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

OPEN = "### "
CLOSE = "</turn>"
MARKS = r"### |</turn>\n?"

# (pattern of a mark with any number of backslashes inside, its first part, its last part)
QUOTABLE_TEXT = [("#", "## "), ("<", "/turn>")]
QUOTABLE_ROLE = [*QUOTABLE_TEXT, (":", " ")]


def quote(text: Column, marks=QUOTABLE_TEXT) -> Column:
    for head, tail in marks:
        text = F.regexp_replace(text, rf"{head}(\\*){tail}", rf"{head}\\$1{tail}")
    return text


def unquote(text: Column, marks=QUOTABLE_TEXT) -> Column:
    for head, tail in marks:
        text = F.regexp_replace(text, rf"{head}\\(\\*){tail}", rf"{head}$1{tail}")
    return text


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(": "), text, F.lit(CLOSE + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as ``array<struct<role, text>>``.

    Cutting at the marks leaves each turn's content at the odd places and
    nothing between turns.
    """

    def turn(content: Column) -> Column:
        colon = F.locate(": ", content)
        return F.struct(
            unquote(F.substr(content, F.lit(1), colon - 1), QUOTABLE_ROLE).alias("role"),
            unquote(F.substr(content, colon + 2)).alias("text"),
        )

    contents = F.filter(F.split(formatted, MARKS), lambda _, i: i % 2 == 1)
    return F.transform(contents, turn)


def _settled(role: Column, text: Column) -> tuple[Column, Column]:
    """Role and text as rendered: verbatim if that parses back, quoted otherwise."""
    parsed = parse_turns(render_turn(role, text))
    same = (F.size(parsed) == 1) & (parsed[0]["role"] == role) & (parsed[0]["text"] == text)
    # A stray mark can also leave one turn that differs only in what lies around it.
    same &= F.size(F.split(render_turn(role, text), MARKS)) == 3
    return (
        F.when(same, role).otherwise(quote(role, QUOTABLE_ROLE)),
        F.when(same, text).otherwise(quote(text)),
    )


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Render each conversation and mark the texts that a model learns from.

    Returns one row per conversation: ``conversation`` (named as in the input),
    ``formatted``, ``loss_spans`` (``array<struct<start, length>>``, in UTF-8
    bytes of ``formatted`` from 0: the texts of ``learned_role``) and
    ``round_trip`` (true when parsing ``formatted`` gives the source turns).

    A NULL role or text counts as empty and an empty text still makes a turn.
    Turns with equal ``order`` are sorted by role, then text; repeated rows are
    repeated turns. Rows without a conversation id form one conversation of
    their own. An empty table gives no rows; other columns are ignored.
    """
    blank = F.lit("")
    rows = turns.select(
        F.col(conversation).alias("id"),
        F.col(order).alias("place"),
        F.coalesce(F.col(role).cast("string"), blank).alias("role"),
        F.coalesce(F.col(text).cast("string"), blank).alias("text"),
    )
    shown_role, shown_text = _settled(F.col("role"), F.col("text"))
    rows = rows.withColumns({"shown_role": shown_role, "shown_text": shown_text}).withColumn(
        "rendered", render_turn(F.col("shown_role"), F.col("shown_text"))
    )
    before = W.partitionBy("id").orderBy("place", "role", "text").rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(F.octet_length("rendered")).over(before), F.lit(0)))
    head = F.octet_length(F.concat(F.lit(OPEN), F.col("shown_role"), F.lit(": ")))
    turn = F.struct(
        "start",
        "role",
        "text",
        "rendered",
        (F.col("start") + head).alias("text_start"),
        F.octet_length("shown_text").cast("long").alias("text_length"),
    )
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: t["rendered"]), "")
    learned = F.filter("turns", lambda t: t["role"] == learned_role)
    spans = F.transform(
        learned, lambda t: F.struct(t["text_start"].alias("start"), t["text_length"].alias("length"))
    )
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (
        whole.select("id", formatted.alias("formatted"), spans.alias("loss_spans"), source.alias("source"))
        .withColumn("round_trip", parse_turns(F.col("formatted")) == F.col("source"))
        .select(F.col("id").alias(conversation), "formatted", "loss_spans", "round_trip")
    )


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and digests of rendered conversations, read back from their text.

    ``turns_sha256`` covers role, newline, text, newline of every parsed turn;
    ``loss_sha256`` and ``loss_chars`` cover the unquoted texts under the loss
    spans, one after the other.
    """
    turns = parse_turns(F.col("formatted"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    raw = F.col("formatted").cast("binary")
    learned = F.transform(
        "loss_spans",
        lambda s: unquote(F.substr(raw, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")),
    )
    return (
        formatted.withColumns({"turns": turns, "learned": F.array_join(learned, "")})
        .select(
            conversation,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "round_trip",
        )
    )
