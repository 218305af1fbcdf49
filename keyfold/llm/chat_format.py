r"""Conversations as training text that can be read back exactly.

Grammar of the text::

    conversation = { turn }
    turn         = "<s>" text "</s>"                     said by the assistant
                 | "[INST]" role "\n" text "[/INST]"     said by anyone else

A text that holds one of the four marks would change the reading. So each turn
is rendered, read back and compared; only where the two differ is a backslash
put inside the marks of its text, and the reader takes one out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
# A mark, with any number of backslashes after its bracket.
_MARK = r"(\\*/?(?:INST\]|s>))"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<]){_MARK}", r"$1\\$2")


def _unescape(text: Column) -> Column:
    # Most texts have no backslash, and looking for one is much cheaper than looking for marks.
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, rf"([\[<])\\{_MARK}", "$1$2")).otherwise(text)


def _render(role: Column, text: Column) -> Column:
    return F.when(role == ASSISTANT, F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(
        F.concat(F.lit("[INST]"), F.url_encode(role), F.lit("\n"), text, F.lit("[/INST]")))


def _segments(formatted: Column) -> Column:
    """The text cut after each closing mark."""
    # The last character of a mark is looked at first, so that whole marks are not tried after every character.
    return F.filter(F.split(formatted, r"(?<=[\]>])(?<=\[/INST\]|</s>)", -1), lambda s: s != "")


def read_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with ``role`` and ``text``."""
    def inside(segment: Column) -> Column:
        own, length = segment.startswith("<s>"), F.length(segment)
        return F.struct(own.alias("own"), F.when(own, F.substr(segment, F.lit(4), length - 7)).otherwise(
            F.substr(segment, F.lit(7), length - 13)).alias("body"))

    def turn(part: Column) -> Column:
        own, body = part["own"], part["body"]
        line = F.instr(body, "\n")
        return F.struct(
            F.when(own, F.lit(ASSISTANT)).otherwise(F.url_decode(F.substr(body, F.lit(1), line - 1))).alias("role"),
            _unescape(F.when(own, body).otherwise(F.substr(body, line + 1))).alias("text"))

    return F.transform(F.transform(_segments(formatted), inside), turn)


def _loss_spans(rendered: Column) -> Column:
    """Code points between the assistant's marks in the joined turns, as start and exclusive end."""
    kind = "array<struct<start:int,end:int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(turn)
        span = F.struct((state["at"] + 3).alias("start"), (end - 4).alias("end"))
        return F.struct(end.alias("at"), F.when(
            turn.startswith("<s>"), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(rendered, begin, step, lambda s: s["spans"])


def format_conversations(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    Turns stand in the order of ``turn_col``; equal numbers are ordered by role,
    then text, and repeated rows are all kept. Null numbers come first. Null roles
    and texts count as empty; a null conversation id is a conversation. Only what
    the assistant says bears loss.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    plain = _render(role, text)
    same = read_turns(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    rendered = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.when(same, plain).otherwise(_render(role, _escape(text))).alias("rendered"))
    conversations = rendered.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "rendered")))["rendered"].alias("turns"))
    return conversations.select(
        F.col("conversation").alias(conversation_col), F.array_join("turns", "").alias("formatted"),
        _loss_spans(F.col("turns")).alias("loss_spans"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """What the model learns to say: the text under the loss spans, as it was written."""
    said = F.transform(loss_spans, lambda s: F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))
    return F.array_join(F.transform(said, _unescape), "")
