"""Text quality rules, defined as thresholds and compiled into one projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from channelwise.llm.columns import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    with_struct_fields,
    split_words,
)
from channelwise.llm.stop_words import STOP_WORDS


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a count from ``compute_text_stats``, or on its ratio to the count ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, stats: Column) -> Column:
        """Check whether a bound is violated, using integer arithmetic so that exact bounds and 0/0 pass."""
        denominator = stats[self.per] if self.per else lit(1)

        def compare_to_bound(bound: float) -> Column:
            fraction = Fraction(bound).limit_denominator()
            return (
                stats[self.count] * fraction.denominator
                - denominator * fraction.numerator
            )

        too_low = lit(False) if self.least is None else compare_to_bound(self.least) < 0
        return (
            too_low
            if self.most is None
            else too_low | (compare_to_bound(self.most) > 0)
        )


THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    Threshold("word_length", "word_chars", per="n_words", least=2, most=15),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold("capitals", "n_capitals", per="word_chars", most=0.5),
    Threshold("stop_words", "n_stop_words", per="n_words", least=0.02),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def judge_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``compute_text_stats`` counts, the ``failed_rules`` names, and ``kept`` (true if none failed).

    Each row is evaluated independently on its full text, with no shuffle or Python UDF. A null text is
    treated as empty: all its counts are 0, and it fails ``too_short``. Pass custom ``stop_words`` for
    languages other than English, French, German and Spanish.
    """
    with_stats = with_struct_fields(
        docs, compute_text_stats(null_to_empty("text"), stop_words)
    )
    required_stats = sorted(
        {name for rule in thresholds for name in (rule.count, rule.per) if name}
    )
    evaluated = with_stats.withColumn(
        "failed_rules", _failed_rules(struct(*required_stats), thresholds)
    )
    return evaluated.withColumn("kept", size("failed_rules") == 0)


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``judge_quality`` would mark as ``kept``, without adding columns."""
    failed_rules = bind_once(
        compute_text_stats(null_to_empty("text"), stop_words),
        lambda stats: _failed_rules(stats, thresholds),
    )
    return docs.where(size(failed_rules).eqNullSafe(0))


def compute_text_stats(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of all counts available to thresholds. Line counts ignore lines without words."""
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_stats(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def ends_with_ellipsis(line: Column) -> Column:
            return rtrim(line).endswith("...") | rtrim(line).endswith("…")

        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            nonblank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _failed_rules(stats: Column, thresholds: Sequence[Threshold]) -> Column:
    names = array(*(when(rule.is_broken(stats), rule.name) for rule in thresholds))
    return array_compact(names.cast("array<string>"))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once, in O(n log n).

    Each trigram is packed into a long (hash in the high bits, position in the low bits), and sorting these
    finds candidate duplicates cheaply. Only the candidates are then sorted by their text, so the count is
    exact despite hash collisions.
    """
    position_bits = 32

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos), get(words, pos + 1), get(words, pos + 2)]

    def find_duplicates(items: Column, key) -> Column:
        def keep_adjacent_duplicates(sorted_items: Column) -> Column:
            def has_same_key(item: Column, other_index: Column) -> Column:
                return key(item) == key(get(sorted_items, other_index))

            return F.filter(
                sorted_items,
                lambda item, i: has_same_key(item, i - 1) | has_same_key(item, i + 1),
            )

        return bind_once(sort_array(items), keep_adjacent_duplicates)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << position_bits) - 1).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at"))

    # The last two trigrams are truncated, so their text cannot equal that of any other trigram.
    packed_trigrams = transform(
        words,
        lambda _, pos: shiftleft(xxhash64(*get_trigram(pos)), position_bits) + pos,
    )
    candidates = find_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, position_bits)
    )
    duplicates = find_duplicates(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    covered_positions = transform(
        duplicates, lambda trigram: sequence(trigram["at"], trigram["at"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))
