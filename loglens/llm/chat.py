r"""Format conversations for training, with Spark expressions only.

The turns of a conversation are collected as structs and sorted, adjacent turns of
one role are merged into a block, and the blocks are concatenated::

    <|turn|>user<|text|>Hello<|text|>Anyone there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

``<|`` only ever starts a mark: inside a text it gets a backslash (``<\|``), and a
text that already has backslashes there gets one more, so every turn can be
read back exactly.  The loss mask lists the assistant's texts as spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored

_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _merged(turns: Column) -> Column:
    """Blocks (role, texts) of adjacent turns with the same role."""

    def step(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        more = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(blocks) > 0) & (F.get(blocks, F.size(blocks) - 1)["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(more))).otherwise(
            F.concat(blocks, F.array(new))
        )

    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    return F.aggregate(turns, none, step)


def _pieces(block: Column) -> Column:
    """A block as pieces of output: marks, and texts that count for the loss or not."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    texts = F.transform(
        block["texts"],
        lambda t: F.array(piece(F.lit(_TEXT), F.lit(False)), piece(escape(t), block["role"] == "assistant")),
    )
    start = F.array(piece(F.concat(F.lit(_TURN), escape(block["role"])), F.lit(False)))
    return F.concat(start, F.flatten(texts), F.array(piece(F.lit(_END), F.lit(False))))


def _loss_spans(pieces: Column) -> Column:
    """Start and length, in code points, of each piece that counts for the loss."""

    def step(state: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = F.array(F.struct(state["at"].alias("start"), length.alias("length")))
        spans = F.when(piece["loss"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + length).alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, ``formatted`` text and ``loss`` spans per conversation.

    Turns go by number, a missing number first, and repeated ones by role and
    text; all rows count.  A NULL role or text is an empty one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = sorted_turns.select("conv_id", _merged(F.col("turns")).alias("blocks")).select(
        "conv_id", F.flatten(F.transform("blocks", _pieces)).alias("pieces")
    )
    return pieces.select(
        "conv_id", F.array_join("pieces.text", "").alias("formatted"), _loss_spans(F.col("pieces")).alias("loss")
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role, text) and ``loss_texts``."""
    blocks = F.slice(F.split("formatted", r"<\|turn\|>", -1), 2, F.length("formatted"))

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, F.lit(1), F.length(block) - len(_END)), r"<\|text\|>", -1)
        role = unescape(parts[0])
        texts = F.slice(parts, F.lit(2), F.size(parts))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    masked = F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    return formatted.withColumns({"turns": F.flatten(F.transform(blocks, turns)), "loss_texts": masked})


def format_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, store them, and digest what reads back."""
    parsed = parse_conversations(stored(format_conversations(turns), "conversations"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
