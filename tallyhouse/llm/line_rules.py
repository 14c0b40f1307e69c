"""Line-level quality filtering: remove non-prose lines, then reject documents with too much text removed.

All rules are row-level built-in expressions, so they need no shuffle or Python UDFs.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.words import WORD_PATTERN, let, null_to_empty, word_count, words

SYMBOL = "[#*$%&|<>]"
# Sentence-ending punctuation in Latin, CJK, Arabic and Indic scripts.
SENTENCE_MARK = "[.!?…。！？؟۔।]"
# Separators between menu or breadcrumb items.
MENU_SEPARATORS = ("|", "»", "›", "•", "·", " > ", " / ")
# Link and button labels, matched against the whole line.
MENU_PHRASES = (
    "back to top",
    "click here",
    "home",
    "learn more",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal footers, consent banners and placeholders.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
RULE_NAMES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    # Navigation: maximum average words per item for a line with two or more separators to count as a menu.
    menu_item_words: int = 3
    menu_phrases: tuple[str, ...] = MENU_PHRASES
    # Boilerplate: longer lines are treated as prose even if they contain one of the phrases.
    boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Punctuation: a line needs a `SENTENCE_MARK` and at most this many runs of symbols or repeated !/? per word.
    max_noise_per_word: float = 0.4
    # Maximum fraction of a document's non-whitespace characters that line filtering may remove.
    max_lost_share: float = 0.4
    # Base thresholds, applied to the original text.
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in `RULE_NAMES` that the line fails, or null if it passes or is blank."""

    def is_menu(num_separators: Column) -> Column:
        return (num_separators >= 2) & (
            word_count(line) - num_separators
            <= rules.menu_item_words * (num_separators + 1)
        )

    def is_noisy(num_runs: Column) -> Column:
        return (num_runs > 0) & (num_runs > rules.max_noise_per_word * word_count(line))

    is_link = line.rlike(rf"(?iu)^\W*+(?:{_regex_alternation(rules.menu_phrases)})\W*$")
    # A substring check is much cheaper than counting regex matches and rules out nearly all prose.
    has_separator = reduce(or_, map(line.contains, MENU_SEPARATORS))
    is_navigation = is_link | (
        has_separator
        & let(F.regexp_count(line, F.lit(_regex_alternation(MENU_SEPARATORS))), is_menu)
    )
    has_phrase = line.rlike(f"(?iu){_regex_alternation(rules.boilerplate_phrases)}")
    is_boilerplate = (F.length(line) <= rules.boilerplate_chars) & has_phrase
    has_bad_punctuation = ~line.rlike(SENTENCE_MARK) | let(
        F.regexp_count(line, F.lit(f"{SYMBOL}+|[!?][!?]+")), is_noisy
    )

    failed_rule = F.when(~line.rlike(WORD_PATTERN), F.lit(None))
    for name, condition in zip(
        RULE_NAMES, (is_navigation, is_boilerplate, has_bad_punctuation)
    ):
        failed_rule = failed_rule.when(condition, name)
    return failed_rule


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _count_word_chars(tokens: Column) -> Column:
    return F.length(F.concat_ws("", tokens)).cast("long")


def _count_repeated_ngram_words(tokens: Column, size: int) -> Column:
    """Count the words covered by n-grams of length `size` that occur more than once in the text.

    The n-gram strings are built and sorted only if the text has duplicate n-gram hashes.
    """

    def build_ngrams(combine: Callable[..., Column]) -> Column:
        first_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - size + 1, F.lit(0))
        )
        return F.transform(
            first_tokens,
            lambda first, i: combine(
                first, *[F.get(tokens, i + n) for n in range(1, size)]
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(size)),
            )
        )

    ngrams = build_ngrams(partial(F.concat_ws, " "))
    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    has_duplicate_hashes = let(build_ngrams(F.xxhash64), _count_duplicates) > 0
    return F.when(
        has_duplicate_hashes,
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _base_metrics(text: Column, rules: QualityRules) -> Column:
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            _count_word_chars(tokens).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            let(nonblank_lines, _count_duplicates).alias("n_dup_lines"),
            _count_repeated_ngram_words(tokens, rules.repeat_window).alias(
                "n_repeat_words"
            ),
        ),
    )


def _apply_line_rules(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).alias("number"),
            first_failed_rule(line, rules).alias("rule"),
            line.alias("line"),
        )

    def remove_failed_lines(lines: Column) -> Column:
        passed = F.filter(lines, lambda entry: entry["rule"].isNull())
        failed = F.filter(lines, lambda entry: entry["rule"].isNotNull())
        return F.struct(
            F.concat_ws("\n", passed["line"]).alias("clean_text"),
            F.transform(failed, lambda entry: entry.dropFields("line")).alias(
                "removed_lines"
            ),
            _count_word_chars(words(F.concat_ws(" ", failed["line"]))).alias(
                "lost_chars"
            ),
        )

    return let(F.transform(F.split(text, "\n"), evaluate_line), remove_failed_lines)


def _build_quality_result(
    metrics: Column, cleaned: Column, rules: QualityRules
) -> Column:
    too_short = metrics["n_words"] < rules.min_words
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    lost_share = cleaned["lost_chars"] / F.greatest(metrics["word_chars"], F.lit(1))
    return F.struct(
        *[
            metrics[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ],
        (too_short | too_repetitive).alias("base_failed"),
        (~too_short & ~too_repetitive & (lost_share <= rules.max_lost_share)).alias(
            "kept"
        ),
        lost_share.alias("lost_share"),
        *[cleaned[name].alias(name) for name in ("removed_lines", "clean_text")],
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for `text`, a `clean_text` column with failed lines removed, and a `kept` flag.

    Base metrics use the full original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (nonblank lines
    that duplicate an earlier line), `n_repeat_words` and `base_failed` (too short or too repetitive).
    `removed_lines` lists the number and rule of each failed line, and `lost_share` is the fraction of `word_chars`
    removed.

    Null text is treated as empty: its metrics are 0 and `kept` is false. Rows are evaluated independently and never
    dropped. Other columns are unconstrained, and empty input produces empty output.
    """
    text = null_to_empty("text")
    parts = F.struct(
        _base_metrics(text, rules).alias("base"),
        _apply_line_rules(text, rules).alias("cleaning"),
    )
    return with_struct_fields(
        docs,
        let(parts, lambda x: _build_quality_result(x["base"], x["cleaning"], rules)),
    )
