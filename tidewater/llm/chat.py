"""Chat transcripts as training examples: one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are the
context and only that reply is trained on.  Turns after the last reply, and
conversations without one, follow in an example without a trained part, so
nothing is lost and the output can be read back.

The template is ``<s>role`` newline ``text</s>`` per turn.  A control string inside
a text (turn marks of this and other common templates) gets a backslash after its
first character, and one that already has backslashes gets one more; reading
takes one away.  All other text is unchanged.

Everything is expressed with DataFrame functions.  A conversation is one row of
turns, as a model's context is, and its examples repeat its beginning.

Defined results: null texts and roles are empty; turns are ordered by turn, then
role and text, nulls first; repeated rows are repeated turns; rows without a
conversation id belong to one conversation; an empty table gives no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
# What follows the first character of a control string.
CONTROL_REST = r"(/?s>|/?INST\]|</?SYS>>|\|[A-Za-z_]+\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, r"$1$2$3")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role_back(line: Column) -> Column:
    """Undo :func:`_one_line`; a mark stands in for doubled backslashes meanwhile."""
    mark = F.lit("\u0000\u0000")
    return F.replace(F.replace(F.replace(line, F.lit("\\\\"), mark), F.lit("\\n"), F.lit("\n")), mark, F.lit("\\"))


def _turn_back(piece: Column) -> Column:
    """Role, newline, text and newline of a formatted turn without its closing mark."""
    role = F.substring(F.substring_index(piece, "\n", 1), F.lit(len(OPEN) + 1), F.length(piece))
    text = F.substring(piece, F.locate("\n", piece) + 1, F.length(piece))
    return F.concat(_role_back(unescape(role)), F.lit("\n"), unescape(text), F.lit("\n"))


def training_examples(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_length)`` per assistant reply.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The trained part
    is ``loss_length`` characters of ``text`` from ``loss_start`` (from 0) on; the
    closing mark isn't part of it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), escape(_one_line(role)), F.lit("\n"))
    formatted = turns.select(
        "conv_id", F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body")).alias("t")
    )
    whole = formatted.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    last = F.size("turns")
    places = F.filter(F.sequence(F.lit(1), last), lambda k: (F.element_at("turns", k)["role"] == "assistant") | (k == last))
    chosen = whole.select("conv_id", "turns", F.posexplode(places).alias("example", "k"))
    reply = F.element_at("turns", F.col("k"))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("k") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    trained = reply["role"] == "assistant"
    return chosen.select("conv_id", "example", F.concat(context, reply["head"]).alias("before"), reply["body"].alias("body"), trained.alias("trained")).select(
        "conv_id",
        "example",
        F.concat("before", "body", F.lit(CLOSE)).alias("text"),
        F.length("before").alias("loss_start"),
        F.when(F.col("trained"), F.length("body")).otherwise(0).alias("loss_length"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Conversation facts recovered from formatted examples alone.

    The last example holds every turn; the trained parts of all examples, in
    order, are the assistant's texts.
    """
    gathered = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", F.expr("substring(text, loss_start + 1, loss_length)").alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    pieces = F.filter(F.split("whole", CLOSE), lambda piece: piece != "")
    loss = F.array_join(F.transform("replies", lambda r: unescape(r["reply"])), "")
    return gathered.select(
        "conv_id",
        F.size(pieces).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(pieces, _turn_back), "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
