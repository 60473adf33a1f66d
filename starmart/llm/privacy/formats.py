"""Column expressions for generating format-preserving surrogates and computing their checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    get,
    least,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from starmart.llm.common.frames import let
from starmart.llm.privacy.names import ALPHABETS

ALNUM = r"[\p{L}\p{N}]"


def alphanumerics(text: Column) -> Column:
    return regexp_replace(text, r"[^\p{L}\p{N}]", "")


def lookalike(value: Column, seed: Column) -> Column:
    """Randomise digits and letters, preserving script, case and vowel/consonant class. Hex values remain valid hex."""

    def replace_char(is_hex: Column, character: Column, idx: Column) -> Column:
        lower = F.lower(character)
        cases = [when(lower.rlike(pattern), letters) for pattern, letters in ALPHABETS]
        alphabet = coalesce(
            when(is_hex & lower.between("a", "f"), "abcdef"), *cases, character
        )
        return let(
            alphabet,
            lambda letters: _match_case(_seeded_choice(letters, seed, idx), character),
        )

    def replace_all(is_hex: Column) -> Column:
        return array_join(
            transform(
                split(value, ""), lambda char, idx: replace_char(is_hex, char, idx)
            ),
            "",
        )

    return let(value.rlike(r"^[\p{XDigit}-]{16,}$|^\p{XDigit}+:"), replace_all)


def apply_mention_format(mention: Column, value: Column) -> Column:
    """Format the alphanumerics of `value` with the case and separators of `mention`, appending any left over."""

    def append_char(acc: Column, character: Column) -> Column:
        is_alnum = character.rlike(ALNUM)
        output_char = when(
            is_alnum, _match_case(left(acc["rest"], lit(1)), character)
        ).otherwise(character)
        remaining = substr(acc["rest"], is_alnum.cast("int") + 1)
        return struct(
            concat(acc["done"], output_char).alias("done"), remaining.alias("rest")
        )

    initial = struct(lit("").alias("done"), alphanumerics(value).alias("rest"))
    return aggregate(
        split(mention, ""),
        initial,
        append_char,
        lambda acc: concat(acc["done"], acc["rest"]),
    )


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, idx: Column) -> Column:
        product = digit.try_cast("int") * (idx % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(split(digits, "")), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def card_like(digits: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number with the same length and first digit."""

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload, pmod(-luhn_remainder(concat(payload, lit("0"))), 10).cast("string")
        )

    return let(
        concat(left(digits, lit(1)), lookalike(substr(digits, lit(3)), seed)),
        append_check_digit,
    )


def iban_remainder(iban: Column) -> Column:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""

    def accumulate(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).try_cast("int")
            % 97
        )

    return aggregate(
        split(concat(substr(iban, lit(5)), left(iban, lit(4))), ""), lit(0), accumulate
    )


def iban_like(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country_code = left(iban, lit(2))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - iban_remainder(concat(country_code, lit("00"), account))
        return concat(country_code, lpad(check_digits.cast("string"), 2, "0"), account)

    return let(lookalike(substr(iban, lit(5)), seed), build_iban)


def address_like(address: Column, seed: Column, extra_digits: int) -> Column:
    """Generate an IPv4 address where each octet has its original digit count plus `extra_digits`, capped at 3."""

    def generate_octet(octet: Column, idx: Column) -> Column:
        n_digits = least(length(octet) + extra_digits, lit(3))
        min_value = get(lit([0, 0, 10, 100]), n_digits)
        n_values = get(lit([1, 10, 90, 156]), n_digits)
        return (min_value + _seeded_int(n_values, seed, idx)).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _seeded_int(upper_bound: Column, seed: Column, idx: Column) -> Column:
    return pmod(xxhash64(seed, idx), upper_bound).cast("int")


def _seeded_choice(letters: Column, seed: Column, idx: Column) -> Column:
    return letters.substr(_seeded_int(length(letters), seed, idx) + 1, lit(1))


def _match_case(character: Column, reference: Column) -> Column:
    return when(reference != F.lower(reference), upper(character)).otherwise(character)
