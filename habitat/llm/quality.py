"""Document quality rules: one table of thresholds, compiled into one projection.

Everything is a Spark SQL expression; no rows leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitat.llm.arrow import free_name

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

SIGNS = ".,;:!?\"'()[]«»“”„‘’¿¡"
# All but the letters of scripts other than Latin, and all but those written without spaces.
NOT_OTHER_LETTERS = r"[\P{L}\p{IsLatin}]+"
NOT_UNSPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"

# The commonest function words of languages in Latin script, in small letters.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on", "with", "be",
    "der", "die", "und", "den", "von", "das", "zu", "mit", "sich", "des", "auf", "ist", "nicht",
    "de", "la", "le", "et", "les", "en", "un", "du", "une", "que", "pour", "est", "dans",
    "el", "y", "los", "del", "se", "las", "por", "su", "con", "no", "una", "para", "es",
    "il", "di", "che", "non", "per", "sono", "gli", "della", "e", "o", "os", "um", "uma", "não", "com", "em", "do", "da",
    "het", "een", "van", "dat", "niet", "op", "zijn", "voor", "i", "w", "z", "na", "się", "nie", "jest", "że", "je", "že",
    "och", "att", "det", "som", "på", "är", "og", "er", "til", "av", "af", "ja", "ei", "että", "oli", "az", "és",
    "hogy", "nem", "egy", "și", "nu", "din", "este", "ve", "bir", "bu", "için", "ile", "yang", "dan", "dengan", "untuk",
    "và", "của", "là", "có", "không", "được", "các", "một",
]


@dataclass(frozen=True)
class Rule:
    """A share of two measures, and the range in which a good document keeps it."""

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")
    unless: str | None = None  # letters that the rule can't judge; it is left out where they are over half of the text


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.5, 12.0, unless="n_unspaced"),
    Rule("symbols_per_word", "n_symbols", "n_words", most=0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", least=0.04, unless="n_other_letters"),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", most=0.5),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _covered_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from windows sorted by content.

    Equal windows are neighbours after sorting; the starts of those that have an
    equal neighbour, in text order, each add the words no earlier window covered.
    """
    def repeated(w: Column, i: Column, sorted_windows: Column) -> Column:
        before, after = F.get(sorted_windows, i - 1), F.get(sorted_windows, i + 1)
        return F.coalesce(before["words"] == w["words"], F.lit(False)) | F.coalesce(
            after["words"] == w["words"], F.lit(False))

    starts = F.sort_array(F.transform(
        F.filter(windows, lambda w, i: repeated(w, i, windows)), lambda w: w["start"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("total")),
        lambda s, p: F.struct(p.alias("last"), (s["total"] + F.least(F.lit(3), p - s["last"])).alias("total")),
        lambda s: s["total"],
    )


def measure(docs: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
    """Add a struct column ``name`` with the measures and verdicts of each text.

    A word is a run of characters other than space and U+0009-U+000D.
    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text; ``n_dup_lines`` the lines that hold a word and
    equal an earlier line.  Stop words are known for the larger languages in Latin
    script.  A text mostly in another script needs none, and one in a script
    without spaces may have words of any length, but both need ``MIN_WORDS``
    words; a language in Latin script that shares no stop words is not kept.  A null text counts as one without words, which has
    too few words to be kept.  Equal rows get equal results, other columns pass
    through, and a column already called ``name`` is replaced.
    """
    if name in docs.columns and name != text:
        docs = docs.drop(name)
    body, words, windows, lines = (free_name(docs, c) for c in ("_body", "_words", "_windows", "_lines"))
    w = F.col(words)
    rest = F.size(w)
    step = docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
    step = step.withColumns({
        words: F.array_remove(F.split(body, WHITE_SPACE), ""),
        lines: F.filter(F.split(body, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")),
    })
    triples = F.arrays_zip(
        F.arrays_zip(w.alias("a"), F.slice(w, 2, F.greatest(rest, F.lit(1))).alias("b"),
                     F.slice(w, 3, F.greatest(rest, F.lit(1))).alias("c")).alias("words"),
        F.sequence(F.lit(0), F.greatest(rest - 1, F.lit(0))).alias("start"),
    )
    step = step.withColumn(windows, F.when(
        rest > 3, F.sort_array(F.slice(triples, 1, F.greatest(rest - 2, F.lit(0))))))
    def letters(others: str) -> Column:
        """Letters left without ``others``; counted only where long characters are many enough for over half of the text."""
        long = F.octet_length(body) - F.length(body)
        return F.when(2 * long > F.length(F.array_join(w, "")), F.length(F.regexp_replace(body, others, ""))).otherwise(
            F.lit(0)).cast("long")

    measures = {
        "n_words": rest.cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, NOT_SYMBOLS, "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(_covered_words(F.col(windows)), F.lit(0).cast("long")),
        "n_stop_words": F.size(F.filter(w, lambda x: F.lower(F.btrim(x, F.lit(SIGNS))).isin(STOP_WORDS))).cast("long"),
        "n_other_letters": letters(NOT_OTHER_LETTERS),
        "n_unspaced": letters(NOT_UNSPACED),
    }
    # Exploding a single struct keeps later filters from repeating the work above for each use of a measure.
    step = step.select(*step.columns, F.explode(F.array(F.struct(
        *(c.alias(n) for n, c in measures.items())))).alias(name))
    return step.withColumn(name, _verdicts(F.col(name), list(measures))).drop(body, words, windows, lines)


def _verdicts(q: Column, measures: list[str]) -> Column:
    """The measures, the share of every rule and the two verdicts."""
    shares = {r.name: F.try_divide(q[r.part], q[r.whole]) for r in RULES}
    base_failed = (q["n_words"] < MIN_WORDS) | (
        100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    kept = ~base_failed
    for r in RULES:
        within = shares[r.name].between(r.least, r.most) if r.most < float("inf") else shares[r.name] >= r.least
        if r.unless:
            within = within | (2 * q[r.unless] > q["word_chars"])
        kept = kept & F.coalesce(within, F.lit(False))
    return F.struct(*(q[n].alias(n) for n in measures), *(c.alias(n) for n, c in shares.items()),
                    base_failed.alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with the columns they came with."""
    name = free_name(docs, "_quality")
    return measure(docs, text, name).where(F.col(name)["kept"]).select(*docs.columns)
