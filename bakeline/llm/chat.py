"""Formatting conversations of typed content parts as training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Placeholder mark of each attachment kind and the tokens that one unit of it
#: (an image tile, a second of audio, a document page) expands to.
ATTACHMENTS = {"image": ("[IMAGE]", 256), "audio": ("[AUDIO]", 25), "document": ("[DOCUMENT]", 512)}

_NAMES = "/?(?:INST|ROLE|TEXT|IMAGE|AUDIO|DOCUMENT|s)"
_CONTROL = rf"([<\[])(\\*)({_NAMES}[>\]])"
_ESCAPED = rf"([<\[])\\(\\*)({_NAMES}[>\]])"
_TURN = r"(?s)(?:\[INST\]|<s>|\[ROLE\]).*?(?:\[/INST\]|</s>|\[/ROLE\])"


def escaped(text: Column) -> Column:
    """Put one more backslash inside each control string of a text.

    ``[INST]`` becomes ``[\\INST]``, and what looked like that before gets two,
    so ``unescaped`` restores every text."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A content part that holds text."""
    return F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0.0).alias("units")
    )


def _shown(parts: Column) -> Column:
    """What the parts put into the turn: escaped text and placeholders.

    Texts that follow each other are escaped as one, as a control string may
    be split between them."""

    def step(state: Column, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        mark = F.lit(None).cast("string")
        for kind, (shown, _) in ATTACHMENTS.items():
            mark = F.when(part["kind"] == kind, F.lit(shown)).otherwise(mark)
        placed = F.struct(F.concat(state["done"], escaped(state["open"]), mark).alias("done"), F.lit("").alias("open"))
        return F.when(mark.isNotNull(), placed).otherwise(F.struct(state["done"].alias("done"), F.concat(state["open"], text).alias("open")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, start, step, lambda state: F.concat(state["done"], escaped(state["open"])))


def _expanded(part: Column) -> Column:
    """Tokens that stand for a part's placeholder later on; text has none."""
    out = F.lit(0).cast("long")
    for kind, (_, each) in ATTACHMENTS.items():
        units = F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(1.0))
        out = F.when(part["kind"] == kind, F.ceil(units * each)).otherwise(out)
    return out


def format_chats(turns: DataFrame) -> DataFrame:
    """Format each conversation as one string with its loss mask.

    ``turns`` has conv_id, turn, role and parts, an array of (kind, text, ref,
    units); other columns are ignored. User turns stand in ``[INST]`` marks,
    assistant turns in ``<s>`` marks, others in ``[ROLE]name[TEXT]`` marks.
    Returns conv_id, segments (text and whether it is trained on, in order),
    formatted (the segments joined), attachments (turn, kind, ref and tokens
    of each placeholder, in order) and expanded_tokens. Turns go by number,
    then by role and content; those without one go last. Null roles, texts and part lists are empty, and
    a kind without a placeholder counts as text. Loss covers the content of
    assistant turns. Conversations are whole rows, as training needs them.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    body = _shown(parts)
    attached = F.transform(
        F.filter(parts, lambda p: p["kind"].isin(*ATTACHMENTS)),
        lambda p: F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded(p).alias("tokens")),
    )
    is_user, is_assistant = role == "user", role == "assistant"
    head = F.when(is_user, "[INST]").when(is_assistant, "<s>").otherwise(F.concat(F.lit("[ROLE]"), escaped(role), F.lit("[TEXT]")))
    tail = F.when(is_user, "[/INST]").when(is_assistant, "</s>").otherwise("[/ROLE]")

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    pieces = F.array(segment(head, F.lit(False)), segment(body, is_assistant), segment(tail, F.lit(False)))
    rows = turns.select("conv_id", F.struct(F.isnull("turn").alias("unplaced"), "turn", role.alias("role"), pieces.alias("pieces"), attached.alias("attached")).alias("row"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    chats = chats.select(
        "conv_id", F.flatten("rows.pieces").alias("segments"), F.flatten("rows.attached").alias("attachments"),
    )
    return chats.select(
        "conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from a formatted conversation."""

    def turn(raw: Column) -> Column:
        named = F.substring_index(raw, "[TEXT]", 1)
        role = F.when(raw.startswith("[INST]"), "user").when(raw.startswith("<s>"), "assistant").otherwise(unescaped(F.substr(named, F.lit(7))))
        skip = F.when(raw.startswith("[INST]"), 6).when(raw.startswith("<s>"), 3).otherwise(F.length(named) + 6)
        end = F.when(raw.startswith("<s>"), 4).otherwise(7)
        return F.struct(role.alias("role"), unescaped(F.substr(raw, skip + 1, F.length(raw) - skip - end)).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and digest what the output holds.

    One row per conversation: its turns and its trained text, both read back
    from the formatted string and mask, as counts and SHA-256 digests."""
    chats = format_chats(conversations.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts")))
    turns = read_turns(F.col("formatted"))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = chats.select("conv_id", turns.alias("turns"), trained.alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
