"""Chat formatting from a declarative template, with a loss flag on every segment.

A finite-state machine over the roles tells whether the turns come in order.
Control strings inside a text get a backslash after their bracket, one more
than they had, so that only real marks of the template separate turns and the
texts read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# role: (mark before the text, mark after it, whether the text is learned)
TEMPLATE = {
    "system": ("[SYS] ", " [/SYS]", False),
    "user": ("[INST] ", " [/INST]", False),
    "assistant": ("<s> ", " </s>", True),
}
# any other role, named after the mark
OTHER = ("[TURN ", " [/TURN]", False)
CONTROL = r"/?(?:SYS\]|INST\]|TURN[ \]]|s>)"
# (state, role): next state; a conversation is in order when every step has an entry and it ends in an answer
TURN_ORDER = {
    ("start", "system"): "asked", ("start", "user"): "question", ("asked", "user"): "question",
    ("question", "assistant"): "answer", ("answer", "user"): "question",
}


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*{CONTROL})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*{CONTROL})", "$1$2")


def in_order(roles: Column) -> Column:
    """Whether an array of roles is accepted by TURN_ORDER."""
    moves = F.create_map(*[F.lit(x) for (state, role), after in TURN_ORDER.items() for x in (f"{state} {role}", after)])
    end = F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(" "), role)), F.lit("wrong")))
    return end == "answer"


def _segments(turn: Column) -> Column:
    """The mark before a turn's text, the escaped text and the mark after it, each with its loss flag."""
    def parts(before: Column, after: str, learned: bool) -> Column:
        flags = ((before, False), (escaped(turn["text"]), learned), (F.lit(after), False))
        return F.array(*[F.struct(text.alias("text"), F.lit(flag).alias("loss")) for text, flag in flags])

    chosen = parts(F.concat(F.lit(OTHER[0]), F.url_encode(turn["role"]), F.lit("] ")), *OTHER[1:])
    for role, (before, *rest) in TEMPLATE.items():
        chosen = F.when(turn["role"] == role, parts(F.lit(before), *rest)).otherwise(chosen)
    return chosen


def format_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, segments, formatted, valid), one row per conversation.

    Turns are ordered by turn, null first, then by role and text. A null text or
    role is empty. Conversations out of order are formatted too, with valid
    false. All turns of a conversation meet in one row, as its text is one string.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    formatted = turns.select("conv_id", in_order(F.transform("turns", lambda t: t["role"])).alias("valid"), F.flatten(F.transform("turns", _segments)).alias("segments"))
    return formatted.select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "valid")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Add turns, an array of (role, text), read back from the formatted string alone."""
    known = {before: role for role, (before, _, _) in TEMPLATE.items()}
    marks = r"\[SYS\] |\[INST\] |<s> |\[TURN [^\]]*\] "
    turn = rf"\G({marks})([\s\S]*?) (?:\[/SYS\]|\[/INST\]|</s>|\[/TURN\])"
    pairs = F.arrays_zip(F.regexp_extract_all("formatted", F.lit(turn), F.lit(1)).alias("mark"), F.regexp_extract_all("formatted", F.lit(turn), F.lit(2)).alias("text"))

    def read(pair: Column) -> Column:
        role = F.url_decode(F.regexp_extract(pair["mark"], r"^\[TURN ([^\]]*)\] $", 1))
        for before, name in known.items():
            role = F.when(pair["mark"] == before, name).otherwise(role)
        return F.struct(role.alias("role"), unescaped(pair["text"]).alias("text"))

    return formatted.withColumn("turns", F.transform(pairs, read))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Turn and loss digests of every conversation, read back from its formatted form."""
    read = read_chats(format_chats(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(said, "utf-8"), 256).alias("turns_sha256"),
                       F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(F.encode(learned, "utf-8"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
