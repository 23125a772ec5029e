"""Turn conversations into training texts with typed content parts.

A template wraps each turn in control strings. Text parts are escaped so that nothing in them
can pass for a control string; image, audio and document parts become one placeholder each,
with the attachment's reference and its expanded token count recorded beside the text. The
result keeps a piece for each turn with the span that training loss applies to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART = "struct<kind: string, text: string, ref: string, units: bigint>"


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<``, backslashes, ``|``, so that ``<|`` never occurs."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line: per cent signs and line feeds as ``%25`` and ``%0A``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """A content part that holds just ``text``."""
    return F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("units")).cast(PART)


def _flatten(parts: Column) -> Column:
    """The parts as one text, in order.

    Neighbouring text parts are escaped together, as a control string could span them.
    """
    state = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    visited = F.aggregate(
        parts,
        state,
        lambda s, p: F.when(
            p["kind"].isin(*TOKENS_PER_UNIT),
            F.struct(F.concat(s["done"], escape(s["open"]), F.lit("<|"), p["kind"], F.lit("|>")).alias("done"), F.lit("").alias("open")),
        ).otherwise(F.struct(s["done"].alias("done"), F.concat(s["open"], F.coalesce(p["text"], F.lit(""))).alias("open"))),
    )
    return F.concat(visited["done"], escape(visited["open"]))


def _tokens(part: Column) -> Column:
    each = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    return F.coalesce(F.element_at(each, part["kind"]) * F.coalesce(part["units"], F.lit(1)), F.lit(0)).cast("long")


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each conversation: ``conv_id, pieces, attachments, attachment_tokens``.

    ``turns`` has ``conv_id, turn, role`` and ``parts``, an array of typed parts (see
    ``PART``); parts of an unknown or null kind count as text, and null texts, roles and parts
    as empty. ``pieces`` holds, in order of turn, ``piece`` (its text in the template) and
    ``loss_start, loss_chars`` (where the trained text lies in it; 0 characters for other
    roles); the pieces joined are the training text. ``attachments`` lists ``turn, kind, ref,
    tokens`` in order of their placeholders. Turns with the same number stand in order of
    role and content, and repeated rows stay. Null conversation ids form one conversation.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN_START), _escape_role(role), F.lit("\n"))
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    body = _flatten(parts)
    attached = F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT))
    attached = F.transform(attached, lambda p: F.struct(F.col("turn").cast("long").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), head.alias("head"), body.alias("body"), attached.alias("attached"))
    one = F.struct(
        "turn",
        "role",
        F.concat("head", "body", F.lit(TURN_END + "\n")).alias("piece"),
        F.length("head").alias("loss_start"),
        F.when(F.col("role").isin(*trained_roles), F.length("body")).otherwise(0).alias("loss_chars"),
        "attached",
    )
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.struct(t["piece"].alias("piece"), t["loss_start"].alias("loss_start"), t["loss_chars"].alias("loss_chars")))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    whole = whole.select("conv_id", pieces.alias("pieces"), attachments.alias("attachments"))
    return whole.withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda s, a: s + a["tokens"]))


def formatted_text(pieces: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["piece"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns in a training text, as ``array<struct<role, text>>`` with all escapes undone."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b, i: i > 0)
    text = lambda b: F.regexp_extract(b, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)
    return F.transform(blocks, lambda b: F.struct(_unescape_role(F.substring_index(b, "\n", 1)).alias("role"), unescape(text(b)).alias("text")))


def read_loss_text(pieces: Column) -> Column:
    """All text under the loss mask, in order, with escapes undone."""
    return F.array_join(F.transform(pieces, lambda p: unescape(F.substring(p["piece"], p["loss_start"] + 1, p["loss_chars"]))), "")
