"""Chat records of many layouts, told apart by their fields and put into one template.

A record is JSON.  The names of its nested fields are hashed, and the hash
selects a mapping that says where the turns are.  All turns are then written as

    <|im_start|>role
    text<|im_end|>

with a mask over the assistants' texts, the part to learn.  Control strings of
this and other templates that occur in a text are broken up by a backslash,
and backslashes are doubled, so the texts can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# The first character of each control string: <| <s> </s> <<SYS>> <</SYS>> [INST] [/INST]
_CONTROL = r"(<(?=\||/?s>|<?/?SYS>)|\[(?=/?INST\]))"
_TURNS = "array<struct<role:string,text:string>>"
LEARNED_ROLE = "assistant"
_BROKEN = "_broken_record"
_QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+'  # up to the closing quote


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names a list of objects with the fields ``role`` and
    ``text``, or ``fields`` lists (role, field) of a record with one field per
    turn, where ``optional`` ones may be missing.  ``roles`` renames roles.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def names(self) -> set[str]:
        return {self.turns, self.role, self.text, *(f for _, f in self.fields)} - {""}

    def shapes(self) -> list[str]:
        """The nested field names of all records that have this layout."""
        if self.turns:
            return [f"OBJECT<{self.turns}: ARRAY<OBJECT<{', '.join(sorted(own))}>>>"
                    for own in ({self.role, self.text}, {self.text}, {self.role})]
        return [f"OBJECT<{', '.join(sorted(self.names() - set(missing)))}>"
                for n in range(len(self.optional) + 1)
                for missing in combinations(self.optional, n)]

    def read(self, record: Column) -> Column:
        """The turns of a JSON string of this layout; null if it is broken."""
        fields = (f"`{self.turns}` array<struct<`{self.role}`:string,`{self.text}`:string>>"
                  if self.turns else ", ".join(f"`{name}` string" for _, name in self.fields))
        parsed = F.from_json(record, f"{fields}, {_BROKEN} string", {
            "maxStringLen": str(2**31 - 1), "columnNameOfCorruptRecord": _BROKEN})

        def turns(r: Column) -> Column:
            if self.turns:
                return F.transform(r[self.turns], lambda t: F.struct(
                    self._renamed(t[self.role]).alias("role"),
                    F.coalesce(t[self.text], F.lit("")).alias("text")))
            return F.filter(F.array(*(F.struct(F.lit(role).alias("role"), r[name].alias("text"))
                                      for role, name in self.fields)),
                            lambda t: t["text"].isNotNull())

        # As the item of a list the record is parsed once, not once for each field.
        return F.get(F.transform(F.array(parsed), lambda r: F.when(r[_BROKEN].isNull(), turns(r))),
                     F.lit(0))

    def _renamed(self, role: Column) -> Column:
        role = F.coalesce(role, F.lit(""))
        return F.coalesce(*(F.when(role == a, F.lit(b)) for a, b in self.roles.items()), role)


LAYOUTS = (
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion")),
           optional=("system",)),
    Layout(fields=(("system", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("input",)),
)


def outline(record: Column) -> Column:
    """A JSON string with its field names but empty texts, zeros, and repeated items once.

    It stays small however long the texts and lists are, while a variant may
    hold no more than 128 MiB.
    """
    names = F.regexp_replace(record, rf'(?s)({_QUOTED}"\s*+:)|{_QUOTED}(")', "$1$2$2")
    zeros = F.regexp_replace(names, r"(?<=[:,\[\s])-?[0-9][0-9.eE+-]*+", "0")
    return F.regexp_replace(
        zeros, r'((?:\{[^{}]*+\}|""|0|true|false|null)\s*+,\s*+)\1++', "$1")


def fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of a variant's nested field names, types and unknown plain fields left out."""
    known = "|".join(sorted({n for layout in layouts for n in layout.names()}))
    shape = F.regexp_replace(F.schema_of_variant(record),
                             r": (?!ARRAY<OBJECT|OBJECT)[A-Z]+(\([0-9,]+\))?(<[^<>]*>)?", "")
    shape = F.regexp_replace(shape, rf"(?<=[<\s])(?!(?:{known})[,>:])[^<>,:]+(?:, |(?=>))", "")
    return F.xxhash64(F.regexp_replace(shape, ", >", ">"))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``turns`` (role, text) to rows whose ``record`` is a JSON string.

    Null texts are empty.  Records of an unknown layout, broken JSON and null
    give null, so they can be told from a record that has no turns.
    """
    parsed = records.withColumn("_outline", outline(F.col("record")))
    # An outline that is too large for a variant raises; it must not pass for broken JSON.
    parsed = parsed.withColumn("_record", F.coalesce(F.try_parse_json("_outline"), F.when(
        F.octet_length("_outline") > 1 << 26, F.parse_json("_outline"))))
    parsed = parsed.withColumn("_shape", fingerprint(F.col("_record"), layouts))
    turns = F.coalesce(*(F.when(F.col("_shape").isin(*(F.xxhash64(F.lit(s)) for s in layout.shapes())),
                                layout.read(F.col("record"))) for layout in layouts),
                       F.lit(None).cast(_TURNS))
    return parsed.withColumn("turns", turns).drop("_outline", "_record", "_shape")


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``formatted`` and ``loss_mask`` to chat records.

    The mask has an entry for each turn: how many characters (code points) from the turn's start
    are skipped, and how many are learned after them.  Line breaks in a role become
    blanks.  Rows without turns get null.
    """
    def head(turn: Column) -> Column:
        return F.concat(F.lit(START), escaped(F.translate(turn["role"], "\n", " ")), F.lit("\n"))

    rows = canonical_turns(records, layouts).withColumn("_parts", F.transform("turns", lambda t: (
        F.struct(head(t).alias("head"), escaped(t["text"]).alias("text"),
                 (t["role"] == LEARNED_ROLE).alias("learned")))))
    return rows.withColumns({
        "formatted": F.array_join(F.transform("_parts", lambda p: F.concat(
            p["head"], p["text"], F.lit(END))), ""),
        "loss_mask": F.transform("_parts", lambda p: F.struct(
            F.length(p["head"]).alias("skipped"),
            F.when(p["learned"], F.length(p["text"])).otherwise(0).alias("learned"))),
    }).drop("_parts", "turns")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` as read back from the formatted text alone, and ``loss_texts``.

    The latter is the text under the loss mask of each turn that has any.
    """
    blocks = F.filter(F.split("formatted", END.replace("|", r"\|")), lambda b: b != "")
    body = F.transform(blocks, lambda b: F.substring(b, len(START) + 1, F.length(b)))
    return formatted.withColumns({
        "turns": F.transform(body, lambda b: F.struct(
            unescaped(F.substring_index(b, "\n", 1)).alias("role"),
            unescaped(F.substring(b, F.instr(b, "\n") + 1, F.length(b))).alias("text"))),
        "loss_texts": F.transform(F.filter(F.arrays_zip(blocks.alias("block"), "loss_mask"),
                                           lambda z: z["loss_mask"]["learned"] > 0), lambda z: (
            unescaped(F.substring(z["block"], z["loss_mask"]["skipped"] + 1,
                                  z["loss_mask"]["learned"]))))})


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats chat records (conv_id, record) and condenses what is read back of each."""
    back = read_chats(format_chats(records))
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
