r"""Chat transcripts formatted into training windows under a token budget.

Running sums of turn tokens cut a conversation at turn boundaries. Every window
repeats the system turn and the last few turns before it, so that it can be
read alone, and only assistant turns that are new in it count for the loss: each
is trained on exactly once.

The template puts ``<|im_start|>role<|im_sep|>text<|im_end|>`` on each turn. Where
a text itself holds ``<|``, a backslash goes between the two characters (one more
if some stand there already), so no text can open or close a turn, and removing
that backslash gives the text back.

All steps are DataFrame functions. Very long conversations are cut every
``SEGMENT`` turns, so none has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY_TURNS = 2
HISTORY_SHARE = 4  # repeated turns take at most budget / HISTORY_SHARE
SEGMENT = 512
TEMPLATE_TOKENS = 4
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
WORD_PIECES = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def turn_tokens(text: Column) -> Column:
    """Tokens of a turn, counted as word pieces of up to six letters, and those of the template."""
    return F.regexp_count(text, F.lit(WORD_PIECES)) + TEMPLATE_TOKENS


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _render(turn: Column) -> Column:
    return F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR), escape(turn["text"]),
                    F.lit(END))


def _loss_spans(turns: Column) -> Column:
    """``[start, end)`` in code points of the assistant texts that are not repeats."""
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(escape(turn["role"])) + len(START + SEPARATOR)
        end = start + F.length(escape(turn["text"]))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        learnt = (turn["role"] == "assistant") & ~turn["repeated"]
        return F.struct((end + len(END)).alias("at"),
                        F.when(learnt, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    empty = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def chat_windows(turns: DataFrame, budget: int = BUDGET, history_turns: int = HISTORY_TURNS,
                 tokens: Column | None = None) -> DataFrame:
    """Windows ``conv_id, window, text, loss_spans, n_turns, n_repeated, n_tokens``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``tokens`` gives the tokens of a row, by default an estimate from its text.
    Turns are taken in order of ``turn``, then role and text; repeated rows
    count as turns of their own; null roles and texts are empty. ``window``
    orders the windows of a conversation. The first ``n_repeated`` turns of a
    window are repeats. A window exceeds the budget only if a single new turn,
    with the system turn, does.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.coalesce(tokens if tokens is not None else turn_tokens(text), F.lit(0)).cast("long").alias("tokens"))
    system = (rows.where("role = 'system'").groupBy("conv_id")
              .agg(F.min(F.struct("turn", "text", "tokens")).alias("system")))
    rows = rows.join(system, "conv_id", "left").withColumn(
        "segment", F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-1)))

    # The last turns of a segment also lead into the next one, as history only.
    leads = F.pmod("turn", F.lit(SEGMENT)) >= SEGMENT - history_turns
    rows = rows.withColumn("carried", F.explode(
        F.when(leads, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    rows = rows.withColumn("segment", F.col("segment") + F.col("carried").cast("int"))

    whole = Window.partitionBy("conv_id", "segment")
    order = whole.orderBy("turn", "role", "text")
    cost = F.when(F.col("carried"), 0).otherwise(F.col("tokens"))
    limit = budget // HISTORY_SHARE
    room = F.greatest(F.lit(budget - limit) - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    past = [F.lag(F.struct("role", "text", "tokens"), k).over(order) for k in range(history_turns, 0, -1)]
    placed = (
        rows.repartition("conv_id", "segment")
        .withColumns({"total": F.sum(cost).over(whole), "upto": F.sum(cost).over(order.rowsBetween(
            Window.unboundedPreceding, 0)), "n": F.row_number().over(order), "past": F.array(*past)})
        .where("not carried")
        .withColumns({"first": F.floor((F.col("upto") - F.col("tokens")) / room),
                      "last": F.floor(F.greatest(F.col("upto") - 1, F.lit(0)) / room)})
        # A turn across a boundary opens the window after it. Where its head would take more than
        # the room kept for history, it gets a window of its own between the two.
        .withColumn("part", F.when(F.col("total") + F.coalesce("system.tokens", F.lit(0)) <= budget, 0)
                    .when((F.col("tokens") <= limit) & (room > 1), 2 * F.col("last"))
                    .otherwise(2 * F.col("first") + (F.col("last") > F.col("first")).cast("int"))))

    def repeat(turn: Column) -> Column:
        return F.struct(turn["role"].alias("role"), turn["text"].alias("text"), F.lit(True).alias("repeated"))

    new = F.array_sort(F.collect_list(F.struct("n", "role", "text")))
    windows = placed.groupBy("conv_id", "segment", "part").agg(
        new.alias("new"), F.min_by("past", "n").alias("past"), F.first("system").alias("system"),
        F.sum("tokens").alias("n_tokens"), F.min("turn").alias("from_turn"))
    usable = F.filter("past", lambda t: t.isNotNull() & (t["role"] != "system"))
    # The latest turns that fit together, within the limit and what the window has left.
    free = F.least(F.lit(limit), F.lit(budget) - F.col("n_tokens") - F.coalesce("system.tokens", F.lit(0)))
    recent = F.filter(usable, lambda t, i: F.aggregate(
        F.slice(usable, i + 1, F.lit(history_turns)), F.lit(0).cast("long"), lambda s, u: s + u["tokens"]) <= free)
    later = F.col("system").isNotNull() & (F.col("from_turn") > F.col("system.turn"))
    head = F.when(later, F.array(repeat(F.col("system")
                                        .withField("role", F.lit("system"))))).otherwise(F.array())
    windows = windows.withColumn("repeats", F.concat(head, F.transform(recent, repeat))).withColumn(
        "turns", F.concat("repeats", F.transform("new", lambda t: F.struct(
            t["role"].alias("role"), t["text"].alias("text"), F.lit(False).alias("repeated")))))
    return windows.select(
        "conv_id", F.struct("segment", "part").alias("window"),
        F.array_join(F.transform("turns", _render), "").alias("text"),
        _loss_spans(F.col("turns")).alias("loss_spans"), F.size("turns").alias("n_turns"),
        F.size("repeats").alias("n_repeated"),
        (F.col("n_tokens") + F.aggregate(recent, F.lit(0).cast("long"), lambda s, t: s + t["tokens"])
         + F.when(later, F.col("system.tokens")).otherwise(0)).alias("n_tokens"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Back from the formatted text: ``new_turns`` (role, text) and ``loss_text`` of each window."""
    parts = F.slice(F.split("text", r"<\|im_end\|>"), F.col("n_repeated") + 1,
                    F.col("n_turns") - F.col("n_repeated"))

    def turn(part: Column) -> Column:
        body = F.substring(part, len(START) + 1, 2 ** 31 - 1)
        return F.struct(unescape(F.substring_index(body, SEPARATOR, 1)).alias("role"),
                        unescape(F.substring_index(body, SEPARATOR, -1)).alias("text"))
    learnt = F.transform("loss_spans", lambda s: unescape(
        F.col("text").substr(s["start"] + 1, s["end"] - s["start"])))
    return windows.withColumns({"new_turns": F.transform(parts, turn),
                                "loss_text": F.array_join(learnt, "")})


def conversation_digests(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Format ``turns``, read the windows back, and digest what they hold for each conversation."""
    back = read_turns(chat_windows(turns, budget)).withColumn("plain", F.array_join(F.transform(
        "new_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
    ordered = F.array_sort(F.collect_list(F.struct("window", "plain", "loss_text")))
    found = back.groupBy("conv_id").agg(
        F.sum(F.size("new_turns")).alias("n_turns"), ordered.alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"))
    plain, learnt = F.array_join("parts.plain", ""), F.array_join("parts.loss_text", "")
    return found.select("conv_id", "n_turns", F.sha2(plain, 256).alias("turns_sha256"),
                        F.length(learnt).cast("long").alias("loss_chars"),
                        F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
