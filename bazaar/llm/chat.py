"""Chat formatting for supervised fine-tuning: one example for every reply.

A turn is written as ``<s>role``, a line break, its text and ``</s>``. Every assistant turn
becomes an example of its own, with all turns before it as context, and only its text is
trained on. Control strings inside texts get a backslash after their first character, which
reading back removes.
"""

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE = "<s>", "</s>"
REPLIES = "assistant"
#: What stands in a control string after its first character; templates of common chat models are covered too.
_REST = r"(?:/?s>|/?INST\]|</?SYS>>|\|\w+\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_REST})", "$1$2")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as training examples.

    Returns conv_id, turns (how many the example holds), text, loss_start and loss_length: the
    characters to train on, counted from 0. A conversation that doesn't end with a reply gives
    one more example that holds all of it and trains nothing, so no turn is lost. Turns with the
    same number are ordered by role and text, rows repeat as often as given, NULL roles and texts
    count as empty, and rows with a NULL conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("given"))
    written = F.transform("given", lambda t: F.struct(
        t.role.alias("role"), F.concat(F.lit(OPEN), F.url_encode(t.role), F.lit("\n")).alias("head"), escape(t.text).alias("text")))
    ends = F.filter(F.sequence(F.lit(1), F.size("all")), lambda i: (F.element_at("all", i).role == REPLIES) | (i == F.size("all")))
    return (turns.select("conv_id", written.alias("all")).withColumn("turns", F.explode(ends))
            .withColumn("last", F.element_at("all", F.col("turns")))
            .withColumn("context", F.array_join(F.transform(
                F.slice("all", 1, F.col("turns") - 1), lambda t: F.concat(t.head, t.text, F.lit(CLOSE))), ""))
            .select("conv_id", "turns", F.concat("context", "last.head", "last.text", F.lit(CLOSE)).alias("text"),
                    (F.length("context") + F.length("last.head")).alias("loss_start"),
                    F.when(F.col("last.role") == REPLIES, F.length("last.text")).otherwise(0).alias("loss_length")))


def read_back(examples: DataFrame) -> DataFrame:
    """Read conversations from their examples: conv_id, turns (array of role and text), trained (array of texts), chars."""
    trained = F.when(F.col("loss_length") > 0, unescape(F.expr("substring(text, loss_start + 1, loss_length)"))).otherwise("")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "turns").alias("text"), F.sort_array(F.collect_list(F.struct("turns", trained.alias("text")))).alias("trained"),
        F.sum(F.length("text")).cast("long").alias("chars"))
    parts = F.split("text", CLOSE)
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda x: F.struct(
        F.url_decode(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, "\n") + 1)).alias("text")))
    return whole.select("conv_id", turns.alias("turns"), F.col("trained.text").alias("trained"), "chars")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations and sum up, from the examples alone, what can be read back from them."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join("trained", "")
    return read_back(chat_examples(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"))
