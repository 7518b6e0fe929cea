"""Quality filtering based on per-language character class and common word distributions.

Language profiles are learned from the whole corpus. The first pass finds each language's common
words, and the second computes per-document counts. Profiles and Jensen-Shannon distances are
derived from those counts. Only built-in column expressions are used.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import ROW_STRUCT, nest_columns, let, unnest_columns
from tallymill.llm.words import WORD_PATTERN, normalize_whitespace, split_words
from tallymill.operators.grouped import top_n_per_group
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize

# Unmatched characters form an extra final class. The classes for a-z and space must come first.
CHARACTER_CLASSES = {
    "small and caseless letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "white space": r"\x20\x09-\x0D",
    "punctuation": r""".,;:'"()\-\p{Pi}\p{Pf}、。，""",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "exclamation and question marks": "!?¡¿",
    "symbols": "#*$%&|<>",
}
_CLASS_INDICES = {name: index for index, name in enumerate(CHARACTER_CLASSES)}
_COMMON_WORD_PATTERN = r"^\p{L}{1,24}$"
_RESULT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("base_failed", "kept", "class_distance", "word_distance"),
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are base-2 Jensen-Shannon distances, from 0 to 1.

    Short documents deviate from their language profile due to sampling noise. To compensate, each
    squared threshold is raised by ``noise_allowance`` times the divergence expected of a random
    sample of the same length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0
    n_common_words: int = 16
    min_profile_docs: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each ``(doc_id, text, lang)`` row.

    - ``n_words`` and ``word_chars``: number of words and total code points in those words
    - ``n_symbols``: number of characters from ``#*$%&|<>``
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: number of words covered by repeated word trigrams
    - ``base_failed``: whether the document has too few words or too much repetition
    - ``kept``: whether it passes the base rules and both distance thresholds
    - ``class_distance`` and ``word_distance``: distances from the document's language profile

    A profile requires ``min_profile_docs`` distinct texts that pass the base rules. If a language
    is null or has too few, only character classes are compared, using the global profile. If the
    whole corpus has too few, the distances are null and only the base rules apply.

    Null text is treated as empty and fails. Text is never truncated. Null and duplicate ids pass
    through, identical rows get identical results, and duplicate texts count once per profile. Other
    columns are ignored, and empty input returns an empty result.
    """
    scored_docs = _apply_quality_rules(
        docs.select(F.struct("doc_id").alias(ROW_STRUCT), "lang", "text"), rules
    )
    return unnest_columns(scored_docs, **{name: name for name in _RESULT_COLUMNS})


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns. No text is shuffled."""
    return unnest_columns(
        _apply_quality_rules(
            nest_columns(docs, lang="lang", text="text"), rules
        ).filter("kept")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    common_words = materialize(find_common_words(docs, rules.n_common_words))
    metrics = materialize(
        _compute_metrics(join_lookup(docs, common_words, "lang", "left"), rules)
    )
    profiles = materialize(_build_language_profiles(metrics, rules))

    global_profile = profiles.filter("of_all").select("class_shares").first()
    fallback = F.lit(global_profile.class_shares if global_profile else None).cast(
        "array<double>"
    )
    language_profiles = profiles.filter("lang IS NOT NULL").drop("of_all")
    scored_docs = join_lookup(metrics, language_profiles, "lang", "left").withColumns(
        {
            "class_distance": jensen_shannon_distance(
                "class_counts", F.coalesce("class_shares", fallback)
            ),
            "word_distance": jensen_shannon_distance("word_counts", "word_shares"),
        }
    )
    is_outlier = _exceeds_distance_limit(
        "class", rules.max_class_distance, rules.noise_allowance
    )
    is_outlier |= _exceeds_distance_limit(
        "word", rules.max_word_distance, rules.noise_allowance
    )
    return scored_docs.withColumn("kept", ~F.col("base_failed") & ~is_outlier)


def find_common_words(docs: DataFrame, n: int) -> DataFrame:
    """Return ``(lang, common)``: each language's top ``n`` alphabetic words by document frequency."""
    doc_frequencies = (
        docs.filter(F.isnotnull("lang"))
        .select("lang", F.explode(F.array_distinct(split_words("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Sort on the regex match instead of filtering, so it runs only once per distinct word.
    is_alphabetic = F.col("word").rlike(_COMMON_WORD_PATTERN)
    candidates = doc_frequencies.withColumn("of_letters", is_alphabetic)
    top_words = top_n_per_group(
        candidates, "lang", [F.desc("of_letters"), F.desc("count"), "word"], n
    )
    word_list = F.sort_array(F.collect_list(F.when(F.col("of_letters"), F.col("word"))))
    return top_words.groupBy("lang").agg(word_list.alias("common"))


def _compute_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            let(lines, _count_duplicates).cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
            _count_character_classes(text).alias("class_counts"),
            _count_common_words(text, F.size(words), F.col("common")).alias(
                "word_counts"
            ),
        )

    # Use a generator so the optimizer cannot inline and recompute the metrics in each expression below.
    metrics = F.inline(F.transform(F.array(split_words("text")), build_metrics))
    n_words = F.col("n_words")
    class_counts = F.col("class_counts")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return docs.select(
        ROW_STRUCT, "lang", F.xxhash64("text").alias("text_hash"), metrics
    ).withColumns(
        {
            "word_chars": (
                _array_sum(class_counts) - class_counts[_CLASS_INDICES["white space"]]
            ).cast("bigint"),
            "n_symbols": class_counts[_CLASS_INDICES["symbols"]].cast("bigint"),
            "base_failed": (n_words < rules.min_words) | is_repetitive,
        }
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting by hash first and comparing text only on a match."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_start(entry: Column) -> Column:
        return entry.bitwiseAND(0x7FFFFFFF).cast("int")

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32)
        + start,
    )
    candidate_trigrams = F.transform(
        _filter_duplicate_entries(packed_hashes, lambda entry: F.shiftright(entry, 32)),
        lambda entry: F.struct(
            F.concat_ws(" ", *get_trigram(unpack_start(entry))).alias("text"),
            unpack_start(entry).alias("start"),
        ),
    )
    repeated_positions = F.transform(
        _filter_duplicate_entries(candidate_trigrams, lambda entry: entry["text"]),
        lambda entry: F.sequence(entry["start"], entry["start"] + 2),
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(repeated_positions)))
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries whose key occurs more than once. Entries must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)


def _count_character_classes(text: Column) -> Column:
    """Count characters per class, with a fast path for a-z and spaces, which dominate most text."""

    def build_counts(remainder: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        n_removed = F.octet_length(text) - F.octet_length(remainder)
        fast_path_counts = let(
            n_spaces, lambda spaces: F.array(n_removed - spaces, spaces)
        )
        remainder_counts = _count_classes_sequentially(
            remainder, list(CHARACTER_CLASSES.values())
        )
        return F.zip_with(
            remainder_counts,
            fast_path_counts,
            lambda count, extra: count + F.zeroifnull(extra),
        )

    return let(
        F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""), build_counts
    )


def _count_classes_sequentially(text: Column, classes: Sequence[str]) -> Column:
    """Count and remove one character class at a time, so each step scans less text."""
    if not classes:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda remainder: F.concat(
            F.array(F.length(text) - F.length(remainder)),
            _count_classes_sequentially(remainder, classes[1:]),
        ),
    )


def _count_common_words(text: Column, n_words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the total count of all other words."""

    def build_counts(matches: Column) -> Column:
        word_counts = F.transform(
            common_words,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )
        return F.array_append(word_counts, n_words - F.size(matches))

    pattern = F.concat(
        F.lit(" (?! )("), F.array_join(common_words, "|"), F.lit(")(?= )")
    )
    padded_text = F.concat(F.lit(" "), normalize_whitespace(text), F.lit(" "))
    return let(F.regexp_extract_all(padded_text, pattern), build_counts)


def _build_language_profiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Build per-language and global profiles as ``(lang, of_all, class_shares, word_shares)``.

    Distinct texts are weighted equally. Character classes use the median share, which is robust to
    outliers. Shares are rounded to thousandths, so an exact median needs at most 1001 counters.
    """
    distributions = (
        metrics.filter("NOT base_failed")
        .select("lang", "text_hash", "class_counts", "word_counts")
        .distinct()
        .withColumns(
            {"classes": _shares("class_counts"), "words": _shares("word_counts")}
        )
    )
    scaled_class_shares = [
        F.round(F.col("classes")[i] * 1000) for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    scaled_word_shares = [
        F.floor(F.get("words", i) * 1e6) for i in range(rules.n_common_words + 1)
    ]
    return (
        distributions.rollup("lang")
        .agg(
            (F.grouping("lang") == 1).alias("of_all"),
            F.count("*").alias("n_docs"),
            F.array(*map(F.median, scaled_class_shares)).alias("class_shares"),
            F.array_compact(F.array(*map(F.sum, scaled_word_shares))).alias(
                "word_shares"
            ),
        )
        .filter(F.col("n_docs") >= rules.min_profile_docs)
        .select(
            "lang",
            "of_all",
            *(_shares(name).alias(name) for name in ("class_shares", "word_shares")),
        )
    )


def _array_sum(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, count: total + count)


def _shares(counts: Column | str) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )


def jensen_shannon_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) of two histograms, or null if either is all zeros."""

    def compute_bin_divergence(p: Column, q: Column) -> Column:
        terms = [
            F.when(prob == 0, 0).otherwise(prob * F.log2(F.try_divide(2 * prob, p + q)))
            for prob in (p, q)
        ]
        return (terms[0] + terms[1]) / 2

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(_shares(left), _shares(right), compute_bin_divergence)
            )
        )
    )


def _exceeds_distance_limit(
    column_prefix: str, threshold: float, noise_allowance: float
) -> Column:
    counts_col = f"{column_prefix}_counts"
    expected_divergence = F.try_divide(
        F.size(counts_col) - 1, 8 * math.log(2) * _array_sum(counts_col)
    )
    exceeds_threshold = (
        F.col(f"{column_prefix}_distance") ** 2
        > threshold**2 + noise_allowance * expected_divergence
    )
    return F.coalesce(exceeds_threshold, F.lit(False))
