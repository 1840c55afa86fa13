"""Generate a unique surrogate for each distinct PII value, derived from a secret key.

Values and surrogates are in canonical form: lowercase and, except for IPv4 addresses,
alphanumeric.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    pmod,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.expressions import let
from tablewright.llm.pii_patterns import ALPHABETS, NAME_STYLES, NameStyle
from tablewright.plans.workspace import materialize

# After this many collisions, treat the format as exhausted and lengthen surrogates by one character.
_ATTEMPTS_PER_LENGTH = 12
_MAX_ATTEMPTS = 96


def choose_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct (``kind``, ``value``) pair.

    Each candidate is a keyed hash of the value, rendered in the value's format. It is rejected if
    it matches a real value anywhere in the corpus or is already assigned. If several values get the
    same candidate, the smallest keeps it. Rejected values are retried, but almost all are resolved
    on the first attempt.
    """
    pending = materialize(entities.select("kind", "value").distinct())
    reserved = [pending.withColumnRenamed("value", "surrogate")]
    mappings = []
    for attempt in range(_MAX_ATTEMPTS):
        inner_hash = sha2(concat_ws("\0", lit(key), lit(attempt), "kind", "value"), 256)
        accepted = materialize(
            pending.withColumn("seed", sha2(concat(lit(key), inner_hash), 256))
            .select("kind", "value", _generate_candidate(attempt).alias("surrogate"))
            .join(reduce(DataFrame.union, reserved), ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        mappings.append(accepted)
        reserved.append(accepted.drop("value"))
        pending = materialize(pending.join(accepted, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, mappings)
    raise RuntimeError(
        "the corpus leaves no unused value for some of its IPv4 addresses"
    )


def _generate_candidate(attempt: int) -> Column:
    kind, value = col("kind"), col("value")
    n_extra_chars = attempt // _ATTEMPTS_PER_LENGTH

    def generate_for_kind(scrambled: Column) -> Column:
        return (
            when(kind == "name", _generate_name(value, attempt))
            .when(kind == "ipv4", _generate_ipv4(value, keep_widths=not n_extra_chars))
            .when(kind == "card", _generate_card_number(value, scrambled))
            .when(kind == "iban", _generate_iban(value, scrambled))
            .otherwise(scrambled)
        )

    padded = concat(value, repeat(substring(value, -1, 1), n_extra_chars))
    return let(_scramble_chars(padded), generate_for_kind)


def _random_index(index: Column, n_choices: Column | int) -> Column:
    return pmod(xxhash64("seed", index), n_choices).cast("int")


def _random_char(alphabet: str, index: Column) -> Column:
    return substring(lit(alphabet), _random_index(index, len(alphabet)) + 1, 1)


def _first_match(cases: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def _scramble_chars(value: Column) -> Column:
    """Randomise digits and letters, preserving character class, script and hexadecimal format."""

    def replace_char(char: Column, index: Column, is_hex: Column) -> Column:
        cases = [(is_hex & (char >= "a"), _random_char("abcdef", index))]
        cases += [
            (char.rlike(pattern), _random_char(alphabet, index))
            for pattern, alphabet in ALPHABETS.items()
        ]
        return _first_match(cases).otherwise(char)

    def replace_all_chars(is_hex: Column) -> Column:
        return transform(
            split(value, ""), lambda char, index: replace_char(char, index, is_hex)
        )

    return array_join(let(value.rlike("^[0-9a-f]+$"), replace_all_chars), "")


def _generate_ipv4(value: Column, keep_widths: bool) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        if not keep_widths:
            return _random_index(index, 256)
        min_values = lit([1, 10, 100])
        n_values = lit([9, 90, 155])
        width_idx = length(original) - 1
        return min_values[width_idx] + _random_index(index, n_values[width_idx])

    return concat_ws(
        ".", transform(split(value, r"\."), generate_octet).cast("array<string>")
    )


def _generate_card_number(value: Column, scrambled: Column) -> Column:
    """Generate a card number with the original leading network digit and a valid Luhn check digit."""
    payload = concat(
        substring(value, 1, 1), substring(scrambled, 2, length(scrambled) - 2)
    )

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return when((index % 2 == 0) & (digit < 9), 2 * digit % 9).otherwise(digit)

    terms = transform(split(reverse(payload), "").cast("array<int>"), apply_luhn_weight)
    return concat(payload, pmod(aggregate(terms, lit(0), lambda acc, x: acc - x), 10))


def _generate_iban(value: Column, scrambled: Column) -> Column:
    """Generate an IBAN with the original country code and valid mod-97 check digits."""
    country = substring(value, 1, 2)
    account = substr(scrambled, lit(5))

    def update_mod97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_name(value: Column, attempt: int) -> Column:
    *non_latin, latin = NAME_STYLES
    cases = [
        (
            value.rlike(rf"^\p{{Is{style.script}}}"),
            _generate_name_in_style(style, value, attempt),
        )
        for style in non_latin
    ]
    return _first_match(cases).otherwise(_generate_name_in_style(latin, value, attempt))


def _generate_name_in_style(style: NameStyle, value: Column, attempt: int) -> Column:
    """Generate a surrogate name in the given style.

    On the first attempt, a common given name maps to a common name of the same gender. In all
    other cases the result is synthetic.
    """
    female, male = (
        split(lit(names.lower()), " ") for names in (style.female, style.male)
    )
    is_female = array_contains(female, value)
    is_male = array_contains(male, value)

    def generate_letter(index: Column) -> Column:
        vowel = _random_char(style.vowels, index)
        return when(index % 2 == 1, vowel).otherwise(
            _random_char(style.consonants, index)
        )

    stem = array_join(
        transform(sequence(lit(0), lit(4 + attempt // 2 * 2)), generate_letter), ""
    )
    is_feminine = is_female | ~is_male & value.rlike(style.feminine_form)
    ending = when(is_feminine, style.feminine_ending).otherwise(style.masculine_ending)
    synthetic_name = concat(stem, ending)
    if attempt > 0:
        return synthetic_name
    candidates = when(is_female, female).when(is_male, male)
    return when(
        is_female | is_male, candidates[_random_index(lit(0), size(candidates))]
    ).otherwise(synthetic_name)
