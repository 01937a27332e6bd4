"""Chats as training text: typed content parts, turn marks, and a record of what is trained on.

Control strings open with ``<|``. Inside texts, a backslash is put between the two characters (one more
where backslashes stand there already), so no text can open or close a turn, and taking one backslash
away again gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ROLE_NEWLINE = "<|newline|>"
TRAINED_ROLE = "assistant"
#: Side of the image patch that becomes one token, tokens per second of sound and per document page.
IMAGE_PATCH = 28
AUDIO_TOKENS = 25
PAGE_TOKENS = 256
PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _piece(text: Column, trained: Column, part: Column | None = None, tokens: Column | None = None) -> Column:
    """A piece of a formatted turn; ``kind`` is set for attachments alone."""
    return F.struct(
        text.alias("text"),
        trained.alias("trained"),
        (part["kind"] if part is not None else F.lit(None).cast("string")).alias("kind"),
        (part["ref"] if part is not None else F.lit(None).cast("string")).alias("ref"),
        (F.coalesce(tokens, F.lit(0)) if tokens is not None else F.lit(None)).cast("long").alias("tokens"),
    )


def visit_text(part: Column, trained: Column) -> Column:
    return _piece(escape(F.coalesce(part["text"], F.lit(""))), trained)


def visit_image(part: Column, trained: Column) -> Column:
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    return _piece(F.lit("<|image|>"), F.lit(False), part, patches)


def visit_audio(part: Column, trained: Column) -> Column:
    return _piece(F.lit("<|audio|>"), F.lit(False), part, F.ceil(part["seconds"] * AUDIO_TOKENS))


def visit_document(part: Column, trained: Column) -> Column:
    return _piece(F.lit("<|document|>"), F.lit(False), part, part["pages"] * PAGE_TOKENS)


def visit_other(part: Column, trained: Column) -> Column:
    return _piece(F.lit("<|attachment|>"), F.lit(False), part, F.lit(0))


VISITORS = {"text": visit_text, "image": visit_image, "audio": visit_audio, "document": visit_document}


def visit(part: Column, trained: Column) -> Column:
    """The piece that the visitor of the part's kind makes of it."""
    made = visit_other(part, trained)
    for kind, visitor in VISITORS.items():
        made = F.when(part["kind"] == kind, visitor(part, trained)).otherwise(made)
    return made


def text_parts(text: Column) -> Column:
    """Plain text as the only part of a turn."""
    rest = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *rest)).cast(PARTS)


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per conversation, from rows of conv_id, turn, role and ``parts`` (see ``PARTS``).

    Returns conv_id, n_turns, segments (text, trained), attachments (kind, ref, tokens) and
    attachment_tokens. The segments joined are the formatted chat; only texts of the assistant are
    trained on. The n-th placeholder in it stands for the n-th attachment, and is to be expanded to as
    many tokens as recorded. Parts of one turn stand on lines of their own.

    Rows count in the order of turn, NULL first, then of role and content; repeated rows stay. A NULL
    role or text is empty; missing parts are passed over; attachments of unknown kind or size have 0
    tokens; rows without conv_id form one conversation; other columns are ignored; an empty table gives
    no rows. A conversation must fit in a row, as its formatted text does.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    trained, untrained = role == TRAINED_ROLE, F.lit(False)
    parts = F.filter(F.coalesce(F.col("parts"), F.array().cast(PARTS)), lambda part: part.isNotNull())
    line = F.array(_piece(F.lit("\n"), untrained))
    content = F.flatten(
        F.transform(parts, lambda part, i: F.when(i > 0, F.concat(line, F.array(visit(part, trained)))).otherwise(F.array(visit(part, trained))))
    )
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_NEWLINE)), F.lit("\n"))
    pieces = F.concat(F.array(_piece(head, untrained)), content, F.array(_piece(F.lit(END), untrained)))
    chats = turns.select("conv_id", F.struct("turn", role.alias("role"), pieces.alias("pieces")).alias("row"))
    chats = chats.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    chats = chats.select("conv_id", F.size("rows").cast("long").alias("n_turns"), F.flatten("rows.pieces").alias("pieces"))
    attachments = F.transform(
        F.filter("pieces", lambda piece: piece["tokens"].isNotNull()), lambda piece: F.struct(piece["kind"], piece["ref"], piece["tokens"])
    )
    return chats.select(
        "conv_id",
        "n_turns",
        F.transform("pieces", lambda piece: F.struct(piece["text"], piece["trained"])).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, part: total + part["tokens"]).alias("attachment_tokens"),
    )


def read_turns(chat: Column) -> Column:
    """The turns (role, text) that a formatted chat holds; attachments are left as placeholders."""
    blocks = F.split(chat, END.replace("|", r"\|"))

    def read(block: Column) -> Column:
        role = F.replace(F.substring_index(F.substr(block, F.lit(len(START) + 1)), "\n", 1), F.lit(ROLE_NEWLINE), F.lit("\n"))
        text = F.substr(block, F.instr(block, F.lit("\n")) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), read)


def read_trained(segments: Column) -> Column:
    """All text that is trained on, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted chats, to compare with their source.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each with a newline after it),
    loss_chars and loss_sha256 (the text trained on), formatted_chars, n_attachments and
    attachment_tokens.
    """
    read = chats.withColumn("chat", F.array_join("segments.text", "")).withColumn("trained", read_trained(F.col("segments")))
    read = read.withColumn("turns", read_turns(F.col("chat")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("chat").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )
