r"""Reply trees as training conversations: every branch is a path, and chosen paths become one text each.

A formatted conversation is a sequence of turns ``<|role|>\ntext</s>\n``.
Strings in a text that could be taken for control strings, here or in common
chat templates, get a backslash inside, so ``</s>`` becomes ``<\/s>``; one more
backslash is added if some are there, so reading takes exactly one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

TURN_END = "</s>\n"
# Control strings that are escaped: <|  <s>  </s>  [INST]  [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _role_mark(role: Column) -> Column:
    """The line that opens a turn.  Backslash and bar of a role are written as \\b and \\p."""
    coded = F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))
    return F.concat(F.lit("<|"), coded, F.lit("|>\n"))


def jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestors at distances 1, 2, 4, ..., and depth, total score and root of every message.

    Each round joins the table with itself and doubles the distance, so a
    thread of n replies takes log2(n) rounds.  A message whose parent is missing
    or is itself begins a thread.  Messages on a cycle of replies, and those below one, have no root
    and are left out.
    """
    known = messages.select(F.col("message_id").alias("_known"))
    step = stored(
        messages.join(known, F.col("parent_id") == F.col("_known"), "left").select(
            F.col("message_id").alias("node"),
            F.when(F.col("_known") != F.col("message_id"), F.col("_known")).alias("up"),
            F.lit(1).cast("long").alias("depth"),
            F.coalesce("score", F.lit(0.0)).cast("double").alias("total"),
            F.col("message_id").alias("root"),
        )
    )
    levels, limit = [], step.count()
    placed, waiting = step.where("up is null"), step.where("up is not null")
    while 2 ** len(levels) <= 2 * limit and not waiting.isEmpty():
        levels.append(waiting.select("node", "up"))
        above = placed.unionByName(waiting).select(
            F.col("node").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"),
            F.col("total").alias("_total"), F.col("root").alias("_root"))
        # Only messages that have not met their root take part.
        step = stored(waiting.join(above, "up").select(
            "node", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"),
            (F.col("total") + F.col("_total")).alias("total"), F.col("_root").alias("root")))
        placed, waiting = placed.unionByName(step.where("up is null")), step.where("up is not null")
    return levels, placed.drop("up")


def choose_branches(messages: DataFrame, per_thread: int | None = 1) -> DataFrame:
    """(root, leaf, rank, branch_score, position, message_id): the messages of the best paths of each thread.

    A path runs from the root to a message without replies; its score is the mean of its messages'
    scores, a null counting as 0, and the smaller leaf id wins a tie.
    ``per_thread`` None keeps every path.  position counts from 1.
    """
    levels, placed = jumps(messages)
    answered = messages.where("parent_id <> message_id").select(F.col("parent_id").alias("node")).distinct()
    leaves = placed.join(answered, "node", "left_anti").withColumn("branch_score", F.col("total") / F.col("depth"))
    best_first = Window.partitionBy("root").orderBy(F.desc("branch_score"), "node")
    leaves = leaves.withColumn("rank", F.row_number().over(best_first))
    if per_thread is not None:
        leaves = leaves.where(F.col("rank") <= per_thread)
    path = stored(leaves.select("root", F.col("node").alias("leaf"), "rank", "branch_score",
                                      F.col("depth").alias("position"), F.col("node").alias("message_id")))
    # Every distance is one sum of powers of two, so each ancestor is reached once.
    for i in reversed(range(len(levels))):
        above = levels[i].select(F.col("node").alias("message_id"), "up")
        path = stored(path.unionByName(path.join(above, "message_id").select(
            "root", "leaf", "rank", "branch_score", (F.col("position") - 2**i).alias("position"),
            F.col("up").alias("message_id"))))
    return path


def format_threads(messages: DataFrame, per_thread: int | None = 1) -> DataFrame:
    """One formatted conversation per chosen path of each thread.

    ``messages`` has columns message_id (unique, not null), parent_id, role,
    text and score.  Returns root, leaf, rank, branch_score, n_turns, formatted
    and loss_spans: start and length, in characters from 0, of each assistant
    text in the formatted one.  A null role or text counts as empty.
    """
    turns = choose_branches(messages, per_thread).join(messages.select("message_id", "role", "text"), "message_id")
    earlier = Window.partitionBy("leaf").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        turns.withColumn("_mark", _role_mark(F.coalesce("role", F.lit(""))))
        .withColumn("_body", escape(F.coalesce("text", F.lit(""))))
        .withColumn("_turn", F.concat("_mark", "_body", F.lit(TURN_END)))
        .withColumn("_start", F.coalesce(F.sum(F.char_length("_turn")).over(earlier), F.lit(0))
                    + F.char_length("_mark"))
    )
    span = F.struct(F.col("_start").cast("int").alias("start"), F.char_length("_body").alias("length"))
    turn = F.struct("position", F.col("_turn").alias("turn"), F.when(F.col("role") == "assistant", span).alias("span"))
    gathered = turns.groupBy("root", "leaf", "rank", "branch_score").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    return gathered.select(
        "root", "leaf", "rank", "branch_score", F.size("t").cast("long").alias("n_turns"),
        F.array_join(F.transform("t", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("t", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of role and text."""
    def turn(part: Column) -> Column:
        mark = F.substring_index(part, "|>\n", 1)
        role = F.replace(F.replace(F.substring(mark, 3, 2**31 - 1), F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))
        return F.struct(role.alias("role"), unescape(F.substr(part, F.char_length(mark) + 4)).alias("text"))

    parts = F.split(formatted, TURN_END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))


def thread_of_turns(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn replies to the one before it.

    Turns that share a number follow each other by role and text.  Rows without a conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    return numbered.select(
        "conv_id", F.concat_ws(":", name, "n").alias("message_id"),
        F.when(F.col("n") > 1, F.concat_ws(":", name, F.col("n") - 1)).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )
