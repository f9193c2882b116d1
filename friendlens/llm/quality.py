"""Quality rules: a document is compared with what its language usually looks like.

Two histograms describe a text: its characters by class, and how often it uses
the most common words of its language.  Each is held against the language's
reference, the mean over all its documents that are long enough, by the
Jensen-Shannon distance (0: the same, 1: nothing in common).  Texts that
are far off, such as tables, symbols or shouting, are rejected, and so are texts that
are very short or mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendlens.session import work_dir

SPACE = r"[\x20\x09-\x0D]+"
# The most frequent words of each language's running text.
COMMON_WORDS = {
    "de": ["der", "die", "und", "das", "von", "zu", "den", "ist"],
    "en": ["the", "of", "and", "to", "in", "is", "that", "for"],
    "es": ["de", "la", "que", "el", "en", "los", "se", "del"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
}
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Distances beyond these reject a text of LEAST_WORDS words or more.
MOST_CHARACTER_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.17
# Word shares of short texts scatter: SCATTER / sqrt(words) is allowed on top.
SCATTER = 0.8
_CLASSES = [r"\p{Lu}", r"[0-9]", r"[#*$%&|<>]", r"[!\"'()+,\-./:;=?@\[\\\]^_`{}~]"]


def _language() -> Column:
    return F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise(F.lit(""))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words in runs of three that the text holds twice or more.

    Runs are sorted by hash with their place, so equal ones are neighbours.
    Most texts have none, and stop at comparing the number of distinct runs.
    """
    def word(i: Column) -> Column:
        return F.get("_words", i)

    last = F.size("_words") - 3
    runs = F.transform(F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array()),
                       lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))
    docs = docs.withColumn("_runs", runs)
    ordered = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"),
                                             ordered).otherwise(F.array().cast(
                                                 "array<struct<h:bigint,i:int>>")))

    def hash_at(i: Column) -> Column:
        return F.get("_sorted", i)["h"]

    found = F.filter("_sorted", lambda x, i: F.coalesce(x["h"] == hash_at(i - 1), F.lit(False))
                     | F.coalesce(x["h"] == hash_at(i + 1), F.lit(False)))
    docs = docs.withColumn("_places", F.sort_array(F.transform(found, lambda x: x["i"])))
    # A run covers three words, or fewer if the next one starts within it.
    covered = F.transform("_places", lambda p, i: F.least(
        F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3))))
    return docs.withColumn("n_repeat_words", F.aggregate(
        covered, F.lit(0).cast("long"), lambda total, n: total + n))


def _those_in(words: list[str]) -> Column:
    return F.filter("_words", lambda w: F.lower(w).isin(words))


def text_features(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules use and the two histograms (shares that sum to 1)."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_classes": F.array(*(F.regexp_count(text, F.lit(c)) for c in _CLASSES))})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_lines", lines)
    common = F.coalesce(*(F.when(F.col("lang") == lang, _those_in(words))
                          for lang, words in COMMON_WORDS.items()),
                        F.array().cast("array<string>"))
    docs = docs.withColumn("_common", F.transform(common, F.lower))
    listed = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(words))
                          for lang, words in COMMON_WORDS.items()), F.lit([""] * 8))
    counts = F.transform(listed, lambda w: F.size(F.filter("_common", lambda x: x == w)))
    others = F.col("word_chars") - F.aggregate("_classes", F.lit(0), lambda a, n: a + n)
    n_words = F.greatest("n_words", F.lit(1))
    docs = docs.withColumns({
        "n_symbols": F.get("_classes", F.lit(2)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "character_shares": F.transform(
            F.concat("_classes", F.array("n_words", others)),
            lambda n: n / F.greatest(F.col("n_words") + F.col("word_chars"), F.lit(1))),
        "word_shares": F.transform(
            F.concat(counts, F.array(F.col("n_words") - F.size("_common"))),
            lambda n: n / n_words)})
    return _repeated_words(docs).drop("_words", "_classes", "_lines", "_common", "_runs",
                                      "_sorted", "_places")


def language_references(features: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Mean histograms of each language; at most one row per entry of COMMON_WORDS, and
    one for all other languages, comes to the driver."""
    def means(column: str, n: int) -> Column:
        own = F.when(F.col("n_words") >= LEAST_WORDS, F.col(column))
        return F.array(*(F.avg(F.get(own, F.lit(i))) for i in range(n)))

    rows = (features.groupBy(_language().alias("lang"))
            .agg(means("character_shares", 6), means("word_shares", 9)).collect())
    return {lang: (characters, words) for lang, characters, words in rows
            if characters[0] is not None}


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance with logarithms to base 2."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: part(p, q) + part(q, p))
    total = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.least(F.greatest(total / 2, F.lit(0.0)), F.lit(1.0)))


def with_verdicts(features: DataFrame,
                  references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    """Adds base_failed, both distances and kept.

    Without a reference (no long text in that language) the distances are null
    and only the base rules decide.
    """
    def reference(at: int) -> Column:
        cases = [F.when(_language() == lang, F.lit(shares[at]))
                 for lang, shares in references.items()]
        return F.coalesce(*cases, F.lit(None).cast("array<double>"))

    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    docs = features.withColumns({
        "base_failed": failed,
        "character_distance": _distance(F.col("character_shares"), reference(0)),
        "word_distance": _distance(F.col("word_shares"), reference(1))})
    far = ((F.col("character_distance") > MOST_CHARACTER_DISTANCE)
           | (F.col("word_distance") > MOST_WORD_DISTANCE + SCATTER / F.sqrt("n_words")))
    return docs.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang and any others) that pass the rules.

    The first pass reads what the references need, the second decides about
    each row where it is, so no text is shuffled.  Null texts have no words
    and go; a null or unlisted language is compared with all such texts.
    """
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    features = text_features(docs.select(own, "text", "lang"))
    judged = with_verdicts(features, language_references(features))
    # The id is always there. It only keeps the optimizer from moving the filter below the
    # arrays of words, which would then be built again for every use of them.
    kept = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judged.select("_row", kept.alias("kept")).where("kept").select("_row.*")


def judged_documents(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict for every row, by doc_id, in one pass over the texts."""
    work_dir(docs.sparkSession)
    features = text_features(docs.select("doc_id", "text", "lang")).drop("text").checkpoint()
    return with_verdicts(features, language_references(features))
