"""Conversations as training windows within a token budget, with a mask over what is to be learned.

Each turn is written as ``<s>role``, a line break, its text and ``</s>``.  Control strings inside texts get
a backslash after their first character, which reading back removes.  Running totals of turn tokens choose
the windows: only whole turns, the system turn first in every window, then a limited number of tokens from
the end of the window before, then new turns.  Only assistant texts that appear for the first time are to
be learned.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
TURN_MARK_TOKENS = 4

# What may follow "<" or "[" in a control string: <s> </s> [INST] [/INST] <|...
_CONTROL = r"(?=\\*(?:/?s>|/?INST\]|\|))"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, F.lit(r"([<\[])" + _CONTROL), F.lit(r"$1\\"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, F.lit(r"([<\[])\\" + _CONTROL), F.lit("$1"))


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: marks, pieces of up to four letters or digits, and its turn marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]")) + TURN_MARK_TOKENS


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of every conversation: ``conv_id``, ``window``, ``text`` and ``turns``.

    ``turns`` gives each turn's place in the conversation, the start (from 1) and length of its text within
    the window, whether it repeats an earlier window and whether it is to be learned.  Turns go by ``turn``,
    then role and text; repeated rows are turns of their own.  A null text or role counts as empty.  A window
    exceeds the budget only for a turn, or a system turn, that takes more than half of it.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("tokens", turn_tokens(F.col("text")))
            .withColumn("place", F.row_number().over(in_order)))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    # The first turn's row carries what the system turn takes from every window.
    system_tokens = F.first(F.when(is_system, F.col("tokens")).otherwise(0)).over(in_order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    half = F.greatest((F.lit(budget - history) - F.col("system_tokens")) / 2, F.lit(1))
    rows = (rows.withColumn("is_system", is_system).withColumn("system_tokens", system_tokens)
            .withColumn("before", F.coalesce(F.sum(F.when(~F.col("is_system"), F.col("tokens"))).over(so_far), F.lit(0)))
            .withColumn("long", ~F.col("is_system") & (F.col("tokens") > half))
            .withColumn("step", F.floor(F.col("before") / half)))
    opens = (F.col("long") | F.lag("long", 1, False).over(in_order)
             | (F.col("step") != F.lag("step").over(in_order))) & (F.col("before") > 0)
    rows = (rows.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int"))
            .withColumn("window", F.sum("opens").over(in_order).cast("int")))
    ends = rows.groupBy("conv_id", "window").agg(F.max(F.col("before") + F.col("tokens")).alias("end"))
    last = ends.groupBy("conv_id").agg(F.max("window").alias("last"))
    rows = rows.join(ends, ["conv_id", "window"]).join(last, "conv_id")
    again = ((F.col("end") - F.col("before") <= history) & (F.col("window") < F.col("last")))
    windows = (F.when(F.col("is_system"), F.sequence(F.lit(0), F.col("last")))
               .when(again, F.array(F.col("window"), F.col("window") + 1)).otherwise(F.array("window")))
    pieces = rows.select(
        "conv_id", "place", F.col("window").alias("first_window"), F.explode(windows).alias("window"),
        (F.col("role") == "assistant").alias("answer"),
        F.concat(F.lit("<s>"), F.url_encode("role"), F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"))
    repeated = F.col("window") != F.col("first_window")
    piece = F.struct("place", "head", "body", repeated.alias("repeated"), (F.col("answer") & ~repeated).alias("learn"))
    listed = pieces.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    size = lambda p: F.char_length(p["head"]) + F.char_length(p["body"]) + 4
    placed = F.aggregate(
        "pieces", F.struct(F.lit(1).alias("at"), F.expr(
            "cast(array() as array<struct<place:int,start:int,length:int,repeated:boolean,learn:boolean>>)").alias("turns")),
        lambda done, p: F.struct((done["at"] + size(p)).alias("at"), F.concat(done["turns"], F.array(F.struct(
            p["place"].alias("place"), (done["at"] + F.char_length(p["head"])).alias("start"),
            F.char_length(p["body"]).alias("length"), p["repeated"].alias("repeated"),
            p["learn"].alias("learn")))).alias("turns")),
        lambda done: done["turns"])
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("</s>"))), "")
    return listed.select("conv_id", "window", text.alias("text"), placed.alias("turns"))


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns of formatted windows, each once: ``conv_id``, ``place``, ``role``, ``text`` and ``learn``."""
    spans = windows.select("conv_id", F.col("text").alias("formatted"), F.explode("turns").alias("t")).where("not t.repeated")
    ahead = F.substring(F.col("formatted"), F.lit(1), F.col("t.start") - 2)
    return spans.select("conv_id", "t.place",
                        F.url_decode(F.substring_index(ahead, "<s>", -1)).alias("role"),
                        unescape(F.substring(F.col("formatted"), F.col("t.start"), F.col("t.length"))).alias("text"),
                        "t.learn")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Digests of what formatted windows hold, to compare with the source, one row per conversation.

    ``turns_sha256`` covers role, line break, text, line break of every turn; ``loss_sha256`` and
    ``loss_chars`` the texts to be learned, in order; ``formatted_chars`` is the size of all windows.
    """
    turn = F.struct("place", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("whole"),
                    F.when(F.col("learn"), F.col("text")).otherwise("").alias("loss"))
    read = read_turns(windows).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    sizes = windows.groupBy("conv_id").agg(F.sum(F.char_length("text")).alias("formatted_chars"))
    loss = F.array_join("turns.loss", "")
    return read.join(sizes, "conv_id").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns.whole", ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
