"""Judge documents by a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from profilecast.llm.corpus import SPACED_WORDS, select_id_and_text


@dataclass(frozen=True)
class QualityRule:
    """A text fails if ``measure``, divided by ``per`` if given, lies outside the inclusive bounds.

    Nothing fails on a ratio whose divisor is 0.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def fails(self) -> Column:
        value = try_divide(self.measure, self.per) if self.per else col(self.measure)
        outside = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return coalesce(outside, lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=15),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for on with as was be by at this from are or have not
    de la le et les des en un une du que qui est dans pour par au sur pas avec
    der die und das den von zu mit sich auf für nicht im ist dem ein eine als
    el y los las se del por con no su una es para al lo
""".split()

# A sort key holds the hash of a window in its upper half, and its place in the lower.
_POSITION_MASK = (1 << 32) - 1


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Measure every text and apply ``rules``, without a shuffle or a user function.

    Each row is judged alone, so null ids and repeated rows pass through. A null or empty text
    measures 0 throughout. The result has ``doc_id``, ``text``, the ``carry`` columns as
    ``carried``, the names of the ``failed_rules``, ``kept`` if there are none, and the measures:

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``, the characters ``#*$%&|<>``, and ``n_stop_words``, in any case;
    - ``n_lines`` that have a word, of which ``n_dup_lines`` equal an earlier one,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end with an ellipsis;
    - ``n_repeat_words``, the words in runs of three that the text holds more than once.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(SPACED_WORDS.pattern))
    parts = struct(SPACED_WORDS.words(text).alias("words"), lines.alias("lines"))
    measures = transform(
        array(parts),
        lambda part: _compute_metrics(part["words"], part["lines"], list(stop_words)),
    )
    failed = [when(rule.fails(), rule.name) for rule in rules]
    # Unpacking with a generator keeps later filters from copying the measures into each condition.
    return (
        select_id_and_text(docs, carry)
        .select("*", inline_outer(measures))
        .withColumn("failed_rules", array_compact(array(*failed).cast("array<string>")))
        .withColumn("kept", size("failed_rules") == 0)
    )


def _compute_metrics(words: Column, lines: Column, stop_words: list[str]) -> Column:
    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def is_cut_off(line: Column) -> Column:
        return _let(
            btrim(line, lit(" \t\r")), lambda x: x.endswith("...") | x.endswith("…")
        )

    letters = concat_ws("", words)
    measures = {
        "n_words": size(words),
        "word_chars": length(letters),
        "n_symbols": regexp_count(letters, lit("[#*$%&|<>]")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(stop_words))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": size(F.filter(lines, is_cut_off)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(
        *(value.cast("bigint").alias(name) for name, value in measures.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated runs of three, exactly and in time n log n.

    Sorting numbers finds the few windows that share a hash, and only those are sorted as text.
    """

    def window(place: Column) -> list[Column]:
        return [get(words, place), get(words, place + 1), get(words, place + 2)]

    def spelled(key: Column) -> Column:
        place = key.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *window(place)).alias("words"), place.alias("place")
        )

    keys = transform(
        sequence(lit(0), size(words) - 3),
        lambda place: xxhash64(*window(place))
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(place),
    )
    suspects = _filter_duplicate_keys(keys, lambda key: shiftright(key, 32))
    repeated = _filter_duplicate_keys(
        transform(suspects, spelled), lambda entry: entry["words"]
    )
    covered = transform(
        repeated, lambda entry: sequence(entry["place"], entry["place"] + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose ``key``, the leading part of their sort order, is not unique."""

    def keep(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, place: key(item).eqNullSafe(key(get(ordered, place - 1)))
            | key(item).eqNullSafe(key(get(ordered, place + 1))),
        )

    return _let(sort_array(items), keep)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and its lambdas refer to it."""
    return get(transform(array(value), body), 0)
