"""Personal data in texts: fixed patterns, and contexts learned from what they find.

E-mail addresses, IP addresses, card and phone numbers have forms of their
own.  They also serve as seeds: the words before them and the words after them
are lexical patterns, and words with digits that stand next to the same words may
be identifiers of a form that no rule knows.  Patterns and instances make up a
graph.  A pattern is as reliable as the instances it occurs with, an instance as
its patterns say, and after a few rounds the patterns with high confidence
and enough seeds name the instances that were unseen so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendlens.session import work_dir

# Each starts where a run of its characters starts or where the last match ended, so
# a long run without a match is read once.  Possessive repeats (++) never go back.
_LOCAL = r"[A-Za-z0-9._%+-]"
KINDS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a kind to be looked for at all.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
_SPAN = "struct<start:bigint,order:int,end:bigint,kind:string>"
LEARNED = "id"
ROUNDS = 3
# A pattern is used if it is this reliable and at least so many different seeds stand in it.
LEAST_CONFIDENCE, LEAST_SEEDS = 0.8, 5
# The last two words before an instance and the first two after it, without signs
# attached to the instance, such as brackets and commas.
_ATTACHED = r"(?<![^\s\p{L}\p{N}])[^\s\p{L}\p{N}]++\z"
_BEFORE = r"(?<!\S)(?:\S++\s++)?\S++(?=\s*+\z)"
_AFTER = r"\A[^\s\p{L}\p{N}]*+\s*+(\S++(?:\s++\S++)?)"
# Private characters that stand for a found match: its first character and the others.
_MARK, _MORE = "\ue000", "\ue001"
# In a pattern, the end of the text and another instance.  As blanks they equal no word.
_EDGE, _OTHER = "\n", "\t"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check digit of card numbers: every second digit from the right counts double."""
    def value(c: Column, i: Column) -> Column:
        n = c.cast("int") * (1 + i % 2)
        return F.when(n > 9, n - 9).otherwise(n)

    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: value(
        F.when(c == "", "0").otherwise(c), i))
    return F.aggregate(values, F.lit(0), lambda total, n: total + n) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        # More than three digits after leading zeros is above 255 in any case.
        parts = F.split(F.regexp_replace(match, r"(^|\.)0+(?=[0-9])", "$1"), r"\.")
        return F.forall(parts, lambda p: (F.length(p) <= 3)
                        & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        digits = _digits(match)
        return F.length(digits).between(12, 19) & _passes_luhn(F.substring(digits, 1, 19))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _spans_of(kind: str, order: int) -> Column:
    """Spans of one kind in ``text``, found by walking over the matches and what is between."""
    text = F.coalesce("text", F.lit(""))
    between = F.split(text, KINDS[kind])
    matches = F.regexp_extract_all(text, F.lit(KINDS[kind]), F.lit(0))
    steps = F.zip_with(between, matches, lambda gap, m: F.struct(
        F.length(gap).cast("long").alias("gap"), F.coalesce(F.length(m), F.lit(0)).alias("n"),
        (m.isNotNull() & F.coalesce(_valid(kind, m), F.lit(False))).alias("valid")))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def walk(state: Column, step: Column) -> Column:
        first = state["at"] + step["gap"]
        span = F.struct(first.alias("start"), F.lit(order).alias("order"),
                        (first + step["n"]).alias("end"), F.lit(kind).alias("kind"))
        return F.struct((first + step["n"]).alias("at"), F.when(
            step["valid"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            .alias("spans"))

    found = F.aggregate(steps, start, walk, lambda state: state["spans"])
    hint = (F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS
            else text.rlike(r"[0-9][\x20-]?[0-9]"))
    return F.when(hint, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Adds ``base_spans``: start, end (exclusive, in code points) and kind, in order."""
    return docs.withColumn("base_spans", F.array_sort(F.concat(
        *(_spans_of(kind, order) for order, kind in enumerate(KINDS)))))


def _context(side: str, words: Column, beyond: Column) -> Column:
    """A pattern: up to two words on one side of an instance, and what ends them if fewer."""
    words = F.lower(F.regexp_replace(words, r"\s+", " "))
    return F.concat(F.lit(side), words,
                    F.when(F.contains(words, F.lit(" ")), F.lit("")).otherwise(beyond))


def _with_marks(docs: DataFrame) -> DataFrame:
    """Adds ``marked``: the text, where each found match is a mark of its length without blanks.

    Matches that overlap are one mark.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(
        "array<struct<from:bigint,start:bigint,end:bigint,first:string>>").alias("parts"))

    def walk(s: Column, b: Column) -> Column:
        part = F.struct(
            s["at"].alias("from"), F.greatest(b["start"], s["at"]).alias("start"),
            b["end"].alias("end"),
            F.when(b["start"] >= s["at"], F.lit(_MARK)).otherwise(F.lit(_MORE)).alias("first"))
        return F.when(b["end"] > s["at"], F.struct(b["end"].alias("at"), F.concat(
            s["parts"], F.array(part)).alias("parts"))).otherwise(s)

    def cut(text: Column, start: Column, end: Column) -> Column:
        return F.substring(text, start.cast("int") + 1, (end - start).cast("int"))

    # The text's own characters of this kind must not pass for marks.
    own = F.translate("text", _MARK + _MORE, "\ue002\ue002")
    parts = docs.withColumn("_own", own).withColumn("_parts", F.aggregate(
        "base_spans", start, walk))
    marks = F.transform("_parts.parts", lambda p: F.concat(
        cut(F.col("_own"), p["from"], p["start"]), p["first"],
        F.repeat(F.lit(_MORE), (p["end"] - p["start"] - 1).cast("int"))))
    return parts.withColumn("marked", F.concat(F.array_join(marks, ""), cut(
        F.col("_own"), F.col("_parts.at"), F.length("_own")))).drop("_own", "_parts")


def _contexts(docs: DataFrame) -> DataFrame:
    """Instances and their neighbours: doc_id, start, end, instance, patterns, seed.

    Instances are the found matches, whatever they hold, and all other words with
    digits.  The words before and those after an instance are a pattern each.  A
    pattern ends early at the text's end or at another instance, and says which it was.
    """
    blank = rf"\s{_MARK}{_MORE}"
    token = rf"{_MARK}{_MORE}*+|(?<![^{blank}])[^{blank}0-9]*+[0-9][^{blank}]*+"
    marked = _with_marks(docs.where(F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))))
    between = F.split("marked", token)
    matches = F.regexp_extract_all("marked", F.lit(token), F.lit(0))
    steps = F.arrays_zip(between.alias("gap"), matches.alias("word"),
                         F.slice(between, 2, F.size(between)).alias("after"))
    rows = marked.select("doc_id", "text", steps.alias("_steps"))

    def beyond(last: Column) -> Column:
        return F.when(last, F.lit(_EDGE)).otherwise(F.lit(_OTHER))

    lengths = F.transform("_steps", lambda s, i: F.struct(
        s["word"].alias("word"), F.length(s["gap"]).cast("long").alias("gap"), F.array(
            _context("<", F.regexp_extract(F.regexp_replace(s["gap"], _ATTACHED, ""), _BEFORE, 0),
                     beyond(i == 0)),
            _context(">", F.regexp_extract(s["after"], _AFTER, 1),
                     beyond(i == F.size("_steps") - 2))).alias("patterns")))
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(
        "array<struct<start:bigint,end:bigint,instance:string,patterns:array<string>,seed:boolean>>")
        .alias("found"))

    def walk(s: Column, x: Column) -> Column:
        first, length = s["at"] + x["gap"], F.coalesce(F.length(x["word"]), F.lit(0))
        seed = F.startswith(x["word"], F.lit(_MARK))
        row = F.struct(first.alias("start"), (first + length).alias("end"), F.when(
            seed, F.substring(F.col("text"), first.cast("int") + 1, length))
            .otherwise(x["word"]).alias("instance"), x["patterns"].alias("patterns"),
            seed.alias("seed"))
        return F.struct((first + length).alias("at"),
                        F.when(x["word"].isNotNull(), F.concat(s["found"], F.array(row)))
                        .otherwise(s["found"]).alias("found"))

    return rows.select("doc_id", F.inline(F.aggregate(lengths, state, walk, lambda s: s["found"])))


def learned_spans(contexts: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Spans (doc_id, start, end) of instances that reliable patterns name.

    Edges of the graph are distinct pairs of pattern and instance.  Seeds keep
    the score 1; other instances start at 0 and get the mean of their patterns.
    """
    single = contexts.withColumn("pattern", F.explode("patterns")).drop("patterns")
    edges = (single.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
             .withColumn("score", F.col("seed").cast("double")).checkpoint())
    for _ in range(rounds):
        patterns = (edges.groupBy("pattern").agg(
            F.avg("score").alias("confidence"), F.count_if("seed").alias("seeds")).checkpoint())
        heard = edges.select("pattern", "instance", "seed").join(patterns, "pattern")
        scores = heard.groupBy("instance").agg(F.avg("confidence").alias("score")).checkpoint()
        edges = (edges.select("pattern", "instance", "seed").join(scores, "instance")
                 .withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("score")))
                 .select("pattern", "instance", "seed", "score").checkpoint())
    reliable = (patterns.where((F.col("confidence") >= LEAST_CONFIDENCE)
                               & (F.col("seeds") >= LEAST_SEEDS)).select("pattern").checkpoint())
    return single.where(~F.col("seed")).join(reliable, "pattern", "left_semi").select(
        "doc_id", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id, base_spans and spans (those and the learned).

    A null text has none.  Rows that occur twice are returned twice.
    """
    work_dir(docs.sparkSession)
    based = with_base_spans(docs.select("doc_id", "text"))
    contexts = _contexts(based).checkpoint()
    more = learned_spans(contexts).distinct().groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", F.lit(len(KINDS)).alias("order"), "end", F.lit(LEARNED).alias("kind")))
        .alias("_more"))
    return based.drop("text").join(more, "doc_id", "left").select(
        "doc_id", "base_spans", F.array_sort(F.concat("base_spans", F.coalesce(
            "_more", F.array().cast(f"array<{_SPAN}>")))).alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced once, under the kind of the first.  All
    other columns and rows stay as they are.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("spans").alias("_spans")).distinct()
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    text, spans = docs["text"], found["_spans"]

    def walk(state: Column, span: Column) -> Column:
        replaced = F.struct(span["end"].alias("at"), F.concat(
            state["text"], F.substring(text, state["at"].cast("int") + 1,
                                       (span["start"] - state["at"]).cast("int")),
            F.lit("<"), span["kind"], F.lit(">")).alias("text"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                          state["text"].alias("text"))
        return F.when(span["start"] >= state["at"], replaced).otherwise(longer)

    masked = F.aggregate(spans, start, walk, lambda s: F.concat(s["text"], F.substring(
        text, s["at"].cast("int") + 1, F.length(text))))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left")
    return joined.select(*(F.when(spans.isNotNull(), masked).otherwise(text).alias(c)
                           if c == "text" else docs[f"`{c}`"] for c in docs.columns))
