"""Formats reply trees as conversations for training, one for each chosen path.

A message has one parent at most, so a tree has as many paths as messages without a
reply.  Paths are found by joining the table of links with itself: each round doubles
the number of steps that a message's link goes up, and the links of all rounds together
reach every ancestor once.  A path of a thousand messages takes ten rounds.  Of each
tree the paths with the highest sum of scores are kept and written in this template:

    <turn>role
    text</turn>

A text that spells one of the marks gets a backslash into it, and one with backslashes
there gets one more, so marks stay unique and texts can be read back exactly.
Backslashes and line feeds in roles are escaped as ``\\\\`` and ``\\n``.

Only ids and scores take part in the search.  Texts are dealt out once, by tree; a
tree that holds more than a thousandth of all messages is dealt out by message and path.

Null roles, texts and scores count as empty and 0, a null tree id is an id like any other,
and rows that share an id follow one another.  A message whose parent is not in the
table begins a tree.  Messages that are their own ancestors have no beginning and are
left out.  An empty table gives an empty one.  A formatted conversation must fit one
value, which Spark limits to 2 GB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.tables import written

BEGIN, END = "<turn>", "</turn>"
LEARNED = "assistant"
#: A tree with more than this share of all messages is dealt out by path; there can only be so many of them.
LARGE_TREES = 1000
ID = ["conv_id", "message_id"]


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in each string that could be read as a mark."""
    return F.regexp_replace(text, r"<(\\*)(/?turn>)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>)", r"<$1$2")


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescaped_role(role: Column) -> Column:
    parts = F.transform(F.split(role, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return unescaped(F.array_join(parts, "\\"))


def turn_ids(turns: DataFrame) -> DataFrame:
    """A plain table of turns (``conv_id``, ``turn``, ``role``, ``text``) with a ``message_id`` that sorts by turn."""
    return turns.withColumn("message_id", F.struct("turn", "role", F.xxhash64("text").alias("text")))


def turn_links(turns: DataFrame) -> DataFrame:
    """Links of a plain table of turns with ids, in which each turn replies to the one before it."""
    before = Window.partitionBy("conv_id").orderBy("message_id")
    return turns.select(*ID).distinct().select(*ID, F.lag("message_id").over(before).alias("parent_id"), F.lit(0.0).alias("score"))


def _keys() -> list[Column]:
    """Tree and message ids as structs, which are equal where both hold null."""
    return [F.struct("conv_id").alias("tree"), F.struct("message_id").alias("node")]


def _onward(links: DataFrame, steps: DataFrame) -> DataFrame:
    """``links`` that end where one of ``steps`` begins, led on to its end."""
    return links.join(steps.select("tree", F.col("node").alias("up"), F.col("up").alias("next")), ["tree", "up"]).drop("up").withColumnRenamed("next", "up")


def reply_paths(links: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages of the ``branches`` best paths of each tree, or of all, from ``conv_id``, ``message_id``, ``parent_id`` and ``score``.

    ``tree``, ``node`` and ``leaf``, a path's last message, hold ids in structs; ``above`` counts the
    steps from the leaf to a message, and ``rank`` is the path's place by score.
    """
    parent = F.when(F.col("parent_id").isNotNull(), F.struct(F.col("parent_id").alias("message_id")))
    nodes = links.select(*_keys(), parent.alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"))
    nodes = written(nodes.groupBy("tree", "node").agg(F.min("up").alias("up"), F.sum("score").alias("score")), "messages")
    n_messages, rounds = nodes.count(), []
    up = written(nodes.drop("score").join(nodes.select("tree", F.col("node").alias("up")), ["tree", "up"], "left_semi").select("tree", "node", "up"), "links")
    # links longer than any path could be go round in a loop
    while not up.isEmpty() and 2 ** len(rounds) <= n_messages:
        rounds.append(up)
        up = written(_onward(up, up).select("tree", "node", "up"), "links")
    leaves = nodes.select("tree", "node").join(up.select("tree", "node"), ["tree", "node"], "left_anti")
    if rounds:
        leaves = leaves.join(rounds[0].select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), F.col("node").alias("up"), F.lit(0).cast("bigint").alias("above"))
    for number, steps in reversed(list(enumerate(rounds))):
        further = _onward(paths, steps).withColumn("above", F.col("above") + 2**number)
        paths = written(paths.unionByName(further), "paths")
    paths = paths.withColumnRenamed("up", "node")
    ranked = paths.join(nodes.drop("up"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.sum("score").alias("score"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    return written(paths.join(ranked, ["tree", "leaf"]), "chosen-paths")


def _formatted(turns: Column) -> Column:
    """The turns of one path as a text; each turn is a struct of ``role`` and ``text``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(BEGIN), t["role"], F.lit("\n"), t["text"], F.lit(f"{END}\n"))), "")


def _learned_spans(turns: Column, learned: str) -> Column:
    """Byte ranges of the texts to learn from, in the text that :func:`_formatted` makes."""
    around = len(f"{BEGIN}\n{END}\n")

    def step(seen: Column, turn: Column) -> Column:
        begin = seen["at"] + F.octet_length(turn["role"]) + len(f"{BEGIN}\n")
        size = F.octet_length(turn["text"])
        span = F.struct(begin.alias("begin"), (begin + size).alias("end"))
        spans = F.when(turn["role"] == learned, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct((seen["at"] + F.octet_length(turn["role"]) + size + around).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, step, lambda seen: seen["spans"])


def format_paths(messages: DataFrame, paths: DataFrame, learned: str = LEARNED) -> DataFrame:
    """Each path as one ``conversation``, with the byte ranges in it (``loss_spans``) that the role ``learned`` has written."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = messages.select(*_keys(), _escaped_role(role).alias("role"), escaped(text).alias("text"))
    sizes = messages.groupBy(F.struct("conv_id").alias("tree")).count()
    large = sizes.where(F.col("count") * LARGE_TREES > messages.count()).select("tree")
    large = F.broadcast(written(large, "large-trees"))  # fewer than LARGE_TREES rows

    def assembled(said: DataFrame, paths: DataFrame) -> DataFrame:
        turns = F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text")))
        return said.join(paths, ["tree", "node"]).groupBy("tree", "leaf").agg(F.first("rank").alias("rank"), F.first("score").alias("score"), turns.alias("turns"))

    by_tree = [df.join(large, "tree", "left_anti").repartition("tree") for df in (said, paths)]
    by_path = [df.join(large, "tree", "left_semi") for df in (said, paths)]
    found = assembled(*by_tree).union(assembled(*by_path))
    return found.select(
        "tree.conv_id", F.col("leaf.message_id").alias("leaf"), "rank", "score",
        _formatted(F.col("turns")).alias("conversation"), _learned_spans(F.col("turns"), learned).alias("loss_spans"),
    )


def format_replies(messages: DataFrame, branches: int | None = 1, learned: str = LEARNED) -> DataFrame:
    """Reply trees (``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text``, ``score``) as conversations."""
    return format_paths(messages, reply_paths(messages.select(*ID, "parent_id", "score"), branches), learned)


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(BEGIN) + 1), F.length(part))
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(_unescaped_role(role).alias("role"), unescaped(text).alias("text"))

    parts = F.split(conversation, f"{END}\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_learned(conversation: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    data = F.array(conversation.cast("binary"))  # as bytes, once for all spans
    cut = lambda data: F.transform(spans, lambda s: unescaped(F.substring(data, s["begin"] + 1, s["end"] - s["begin"]).cast("string")))
    return F.transform(data, cut)[0]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats a plain table of turns, reads the result back and sums up what it holds, per conversation."""
    named = turn_ids(turns.select("conv_id", "turn", "role", "text"))
    made = format_paths(named, reply_paths(turn_links(named)))
    read = made.select("conv_id", "conversation", read_turns(F.col("conversation")).alias("turns"), read_learned(F.col("conversation"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("conversation").cast("bigint").alias("formatted_chars"),
    )
