"""Quality rules: one table of thresholds compiled into a single projection.

Every measure is an expression over built-in functions, so the whole check
runs inside one scan of the documents, without a shuffle and without Python.

Defined results for odd rows: a null, empty or blank text has no words, all
its counts are 0 and it fails the base rule; columns of the input other than
the key and the text are ignored; repeated rows are judged one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# Frequent function words of languages in Latin script, counted in lower case only.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with",  # English
    "der", "die", "das", "und", "den", "mit", "von", "ist", "nicht", "ein",  # German
    "le", "la", "les", "de", "et", "des", "un", "une", "que", "pour",  # French
    "el", "los", "y", "en", "se", "por", "con", "no", "una", "su",  # Spanish
    "il", "di", "che", "non", "per", "del", "sono", "gli", "nel", "della",  # Italian
    "os", "do", "da", "em", "um", "uma", "para", "com", "dos", "mais",  # Portuguese
    "het", "een", "van", "dat", "op", "niet", "zijn", "voor", "met", "aan",  # Dutch
    "och", "att", "det", "som", "av", "till", "inte", "har", "og", "ikke",  # Swedish, Danish and Norwegian
    "nie", "na", "jest", "się", "że", "jak", "je", "že", "si", "ve",  # Polish and Czech
    "bir", "bu", "çok", "için", "ja", "ei", "az", "egy", "hogy", "nem",  # Turkish, Finnish and Hungarian
)


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high]; a missing bound is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Ratios are per word, but for the line ratios, which are per line with a word.
# Texts in another script than Latin have no stop-word ratio and cannot break its rule. Their
# letters take two bytes or more each; in Latin script few letters do.
RULES = (
    Rule("word_length", "mean_word_length", 2.0, 20.0),
    Rule("symbols", "symbol_ratio", high=0.3),
    Rule("shouting", "exclamation_ratio", high=0.3),
    Rule("capitals", "capital_word_ratio", high=0.6),
    Rule("stop_words", "stop_word_ratio", low=0.01),
    Rule("repeated_lines", "duplicate_line_ratio", high=0.4),
    Rule("cut_lines", "ellipsis_line_ratio", high=0.5),
)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words covered by runs of ``window`` words that occur twice or more in the text."""
    n = F.size(words)

    def cover(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, k: (F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)))
                | (F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            )
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        return F.aggregate(
            _let(ordered, starts),
            F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda acc, p: F.struct(
                (acc["n"] + F.least(F.lit(window), p - acc["last"])).alias("n"), p.alias("last")
            ),
            lambda acc: acc["n"],
        )

    # Hashes of spans are joined to hashes of twice the span until one more
    # join, of two spans that may overlap, gives the window.
    def joined(shift: int):
        def pairs(hashes: Column) -> Column:
            size = F.size(hashes) - shift
            return F.zip_with(
                F.slice(hashes, 1, size), F.slice(hashes, shift + 1, size), lambda a, b: F.xxhash64(a, b)
            )

        return pairs

    runs, span = F.transform(words, lambda w: F.xxhash64(w)), 1
    while span < window:
        shift = min(span, window - span)
        runs, span = _let(runs, joined(shift)), span + shift
    return F.when(n < window, F.lit(0)).otherwise(
        _let(
            runs,
            lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(cover(r)),
        )
    )


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the counts that the rules are made of, over the whole text."""
    body = F.coalesce(F.col(text), F.lit(""))
    core = F.btrim(body, F.lit(BLANKS))
    blank = core == ""
    lists = docs.select(
        F.col(key),
        body.alias("body"),
        F.when(blank, F.array().cast("array<string>")).otherwise(F.split(core, BLANK_RUN)).alias("words"),
        F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"),
    )
    count = lambda pattern: F.regexp_count("body", F.lit(pattern)).cast("long")
    return lists.select(
        F.col(key),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        count("!").alias("n_exclamations"),
        count(r"(?:^|[\x20\x09-\x0D])\p{Lu}{2,}(?![\p{Ll}])").alias("n_capital_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        (F.octet_length("body") - F.length("body")).cast("long").alias("n_further_bytes"),
        count(r"(?:\.\.\.|\x{2026})[\x20\x09\x0B-\x0D]*(?:\n|$)").alias("n_ellipsis_lines"),
    )


def quality_verdicts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Measures of every document, the names of the rules it breaks, and whether it is kept."""
    measured = text_measures(docs, key, text)
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    per_line = lambda c: F.col(c) / F.greatest("n_lines", F.lit(1))
    ratios = {
        "mean_word_length": per_word("word_chars"),
        "symbol_ratio": per_word("n_symbols"),
        "exclamation_ratio": per_word("n_exclamations"),
        "capital_word_ratio": per_word("n_capital_words"),
        "stop_word_ratio": F.when(2 * F.col("n_further_bytes") <= F.col("word_chars"), per_word("n_stop_words")),
        "duplicate_line_ratio": per_line("n_dup_lines"),
        "ellipsis_line_ratio": per_line("n_ellipsis_lines"),
    }

    def broken(rule: Rule) -> Column:
        value, out = ratios[rule.measure], F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        return F.when(out, F.lit(rule.name))

    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return measured.select(
        "*",
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*[broken(r) for r in rules])).alias("broken_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def passing_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    whole = docs.select(F.struct("*").alias("document"), F.col(text).alias("body_text"))
    judged = quality_verdicts(whole, "document", "body_text")
    # A filter would be moved below the measures and compute them once per rule; an explode stays above.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("document"))).alias("document")).select("document.*")
