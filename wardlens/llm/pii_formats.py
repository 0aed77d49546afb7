"""PII formats: the regex pattern, validation rule and format-preserving pseudonymisation for each type."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.llm.feistel import FeistelCipher, bind, split_chars
from wardlens.llm.pii_dates import (
    DIGIT_FIRST_PATTERNS,
    MONTH_FIRST_PATTERN,
    date_pseudonym,
)


class PiiFormat(NamedTuple):
    """``pattern`` must have no capturing groups. ``replace`` returns a match's pseudonym, or null if it is invalid."""

    name: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _substring_as_long(digits: Column, start: int, length: int) -> Column:
    return F.substring(digits, start, length).cast("long")


def _zero_pad(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _int_div(number: Column, divisor: Column | int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def _power_of_ten(exponent: Column) -> Column:
    return F.pow(10, exponent).cast("long")


def _replace_digits(original: Column, digits: Column) -> Column:
    """Replace the digits of ``original`` with ``digits`` in order, preserving all other characters."""

    def substitute(new_digits: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            digit_position = F.length(_extract_digits(F.left(original, index + 1)))
            return F.when(
                char.between("0", "9"), F.substr(new_digits, digit_position, F.lit(1))
            ).otherwise(char)

        return F.array_join(F.transform(split_chars(original), replace_char), "")

    return bind(digits, substitute)


def _radix_field(value: Column, min_value: int, radix: int) -> Column:
    """Build a mixed-radix field with ``radix`` possible values starting at ``min_value``."""
    return F.struct(
        (value - min_value).alias("rank"),
        F.lit(min_value).alias("lowest"),
        F.lit(radix).alias("choices"),
    )


def _permute_fields(fields: Column, cipher: FeistelCipher, name: str) -> Column:
    """Permute three or more fields together as the digits of one mixed-radix number and return their new values."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def permute(parts: Column) -> Column:
        def domain_size_from(index: Column | int) -> Column:
            radices = F.slice(parts["choices"], F.lit(index) + 1, F.size(parts))
            return F.aggregate(radices, one, lambda acc, radix: acc * radix)

        def decode_fields(permuted: Column) -> Column:
            def decode_field(part: Column, index: Column) -> Column:
                return (
                    part["lowest"]
                    + _int_div(permuted, domain_size_from(index + 1)) % part["choices"]
                )

            return F.transform(parts, decode_field)

        rank = F.aggregate(
            parts, zero, lambda acc, part: acc * part["choices"] + part["rank"]
        )
        columns = domain_size_from(2)
        tweak = F.concat(F.lit(name), parts["lowest"].cast("string"))
        return bind(
            cipher.permute_number(
                rank, _int_div(domain_size_from(0), columns), columns, tweak
            ),
            decode_fields,
        )

    return bind(fields, permute)


def _luhn_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for ``payload``."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(split_chars(F.reverse(payload)), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.pmod(-total, 10).cast("string")


def _pseudonymise_card(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a Luhn-valid card number, preserving the leading industry digit and recomputing the check digit."""

    def pseudonymise(digits: Column) -> Column:
        size = F.length(digits) - 2
        industry = F.substring(digits, 1, 1)
        rows = _power_of_ten(_int_div(size, 2))
        columns = _power_of_ten(_int_div(size + 1, 2))
        account = F.substr(digits, F.lit(2), size).cast("long")
        permuted = cipher.permute_number(
            account, rows, columns, F.concat_ws(" ", F.lit("card"), industry, size)
        )
        new_digits = bind(
            F.concat(industry, _zero_pad(permuted, size)),
            lambda x: F.concat(x, _luhn_digit(x)),
        )
        is_valid = _luhn_digit(F.left(digits, size + 1)) == F.substring(digits, -1, 1)
        return F.when(is_valid, _replace_digits(match, new_digits))

    return bind(_extract_digits(match), pseudonymise)


def _pseudonymise_card_lenient(match: Column, cipher: FeistelCipher) -> Column:
    """Like :func:`_pseudonymise_card`, but accept an invalid check digit and preserve its error in the pseudonym."""

    def strip_check_digit(number: Column) -> Column:
        return F.left(number, F.length(number) - 1)

    def pseudonymise(expected_digit: Column) -> Column:
        def restore_error(card: Column) -> Column:
            check_digit = F.pmod(
                _substring_as_long(card, -1, 1)
                + _substring_as_long(match, -1, 1)
                - expected_digit.cast("long"),
                10,
            )
            return F.concat(strip_check_digit(card), check_digit.cast("string"))

        return bind(
            _pseudonymise_card(
                F.concat(strip_check_digit(match), expected_digit), cipher
            ),
            restore_error,
        )

    return bind(_luhn_digit(_extract_digits(strip_check_digit(match))), pseudonymise)


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two IBAN check digits using ISO 7064 mod 97-10."""

    def update_remainder(acc: Column, char: Column) -> Column:
        return (
            acc * F.when(char <= "9", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    rearranged = F.concat(F.replace(account, F.lit(" ")), country, F.lit("00"))
    return _zero_pad(
        98 - F.aggregate(split_chars(rearranged), F.lit(0), update_remainder), 2
    )


def _pseudonymise_iban(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN with valid check digits, recomputing them and preserving the country code and spacing."""
    country = F.substring(match, 1, 2)
    account = F.replace(F.substr(match, F.lit(5)), F.lit(" "))
    permuted = cipher.permute_text(account, F.concat(F.lit("iban "), country))
    new_iban = bind(
        permuted,
        lambda bban: F.concat(country, _iban_check_digits(country, bban), bban),
    )
    replacement = F.when(match.contains(" "), "$1 ").otherwise("$1")
    is_valid = _iban_check_digits(country, account) == F.substring(match, 3, 2)
    return F.when(
        is_valid, F.regexp_replace(new_iban, F.lit("(.{4})(?!$)"), replacement)
    )


def _pseudonymise_ssn(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a valid SSN: area 001 to 899 except 666, with a non-zero group and serial."""
    area = _substring_as_long(match, 1, 3)
    group = _substring_as_long(match, 5, 2)
    serial = _substring_as_long(match, 8, 4)
    fields = F.array(
        _radix_field(area - (area > 666).cast("long"), 1, 898),
        _radix_field(group, 1, 99),
        _radix_field(serial, 1, 9999),
    )

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("long"),
            parts[1],
            parts[2],
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, bind(_permute_fields(fields, cipher, "ssn"), format_ssn))


def _pseudonymise_us_phone(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a US phone number that starts with ``+1`` or whose area code and exchange are both at least 200.

    The area code and exchange each stay within their original range, 000-199 or 200-999.
    """

    def to_radix_field(code: Column) -> Column:
        return F.when(code >= 200, _radix_field(code, 200, 800)).otherwise(
            _radix_field(code, 0, 200)
        )

    def pseudonymise(digits: Column) -> Column:
        area = _substring_as_long(digits, -10, 3)
        exchange = _substring_as_long(digits, -7, 3)
        fields = F.array(
            to_radix_field(area),
            to_radix_field(exchange),
            _radix_field(_substring_as_long(digits, -4, 4), 0, 10_000),
        )
        permuted = _permute_fields(fields, cipher, "phone")
        country = F.left(digits, F.length(digits) - 10)
        new_digits = bind(
            permuted,
            lambda x: F.format_string("%s%03d%03d%04d", country, x[0], x[1], x[2]),
        )
        return F.when(
            match.startswith("+") | (F.least(area, exchange) >= 200),
            _replace_digits(match, new_digits),
        )

    return bind(_extract_digits(match), pseudonymise)


def _pseudonymise_international_phone(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving the first three digits, which contain the country code.

    The pattern already requires 8 to 15 digits, so every match is valid.
    """
    prefix = F.substring(_extract_digits(match), 1, 3)
    suffix = F.substr(_extract_digits(match), F.lit(4))
    return _replace_digits(
        match,
        F.concat(
            prefix, cipher.permute_text(suffix, F.concat(F.lit("phone "), prefix))
        ),
    )


def _pseudonymise_ipv4(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address whose four octets are at most 255, preserving each octet's digit count."""

    def to_radix_field(octet: Column) -> Column:
        multi_digit_field = F.when(octet < 100, _radix_field(octet, 10, 90)).otherwise(
            _radix_field(octet, 100, 156)
        )
        return F.when(octet < 10, _radix_field(octet, 0, 10)).otherwise(
            multi_digit_field
        )

    octets = F.split(match, "[.]").cast("array<bigint>")
    permuted = _permute_fields(F.transform(octets, to_radix_field), cipher, "ip")
    return F.when(
        F.array_max(octets) <= 255, F.array_join(permuted.cast("array<string>"), ".")
    )


def _pseudonymise_ipv6(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv6 address, preserving the first group, which identifies the address type.

    A valid address has eight groups, or fewer with exactly one ``::``.
    """
    prefix = F.substring(match, 1, 4)
    suffix = F.substr(match, F.lit(5))
    num_groups = F.regexp_count(match, F.lit("[^:]+"))
    num_double_colons = F.regexp_count(match, F.lit("::"))
    is_valid = ((num_groups == 8) & (num_double_colons == 0)) | (
        (num_groups < 8) & (num_double_colons == 1)
    )
    return F.when(
        is_valid,
        F.concat(
            prefix,
            cipher.permute_text(suffix, F.concat(F.lit("ipv6 "), prefix), letters=6),
        ),
    )


def _pseudonymise_mac_address(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a MAC address. Any six bytes are valid."""
    return cipher.permute_text(match, F.lit("hardware"), letters=6)


def _pseudonymise_email(match: Column, cipher: FeistelCipher) -> Column:
    """Permute the mailbox and host separately, so addresses that share a host still do. The TLD is preserved."""
    mailbox, host, tld = (
        F.regexp_extract(match, r"^(.*)@(.*)(\.[^.]*)$", group) for group in (1, 2, 3)
    )

    def build_address(new_host: Column) -> Column:
        tweak = F.concat(F.lit("mailbox "), new_host if cipher.backward else host, tld)
        return F.concat(cipher.permute_text(mailbox, tweak), F.lit("@"), new_host, tld)

    return bind(cipher.permute_text(host, F.lit("host")), build_address)


def _pseudonymise_credential(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a credential, preserving the password or token label, or the access key prefix."""
    label = F.regexp_extract(match, f"^(?:{SECRET_LABEL}|{KEY_PREFIX})", 0)
    return F.concat(
        label,
        cipher.permute_text(F.substr(match, F.length(label) + 1), F.lit("credential")),
    )


def _standalone_number_pattern(*patterns: str) -> str:
    """Build a regex for numbers that are not part of a word or a longer number. A ``T`` and a time may follow."""
    return rf"(?=[0-9+(])(?<![0-9][-./])(?:{'|'.join(patterns)}){NUMBER_END}"


SECRET_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])"""
)
KEY_PREFIX = "A[KS]IA"
WORD_END = "(?![0-9A-Za-z])"
NUMBER_END = r"(?!(?!T\d\d:)[0-9A-Za-z]|[-./]\d)"
OCTET = r"(?:0|[1-9]\d{0,2})"
HEX = "[0-9A-Fa-f]"

EMAIL = (
    r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,16}[A-Za-z]{2,24}+"
)
CREDENTIAL = (
    f"{SECRET_LABEL}[A-Za-z0-9_+/-]{{8,}}+|{KEY_PREFIX}[0-9A-Z]{{16}}{WORD_END}"
)
IBAN = (
    r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)"
    + WORD_END
)
# Shorter numbers must have a payment card prefix; otherwise 10% of millisecond timestamps would be false positives.
CARD = _standalone_number_pattern(
    r"\d{15,19}",
    r"[3-6]\d{12,13}",
    r"\d{4}(?:[ -]\d{4}){3}",
    r"\d{4}[ -]\d{6}[ -]\d{4,5}",
)
US_PHONE = _standalone_number_pattern(
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", r"\+1 ?\d{10}"
)
# Match only global, unique local and link-local addresses to avoid false positives on scoped names in source code.
IPV6_PREFIX = f"(?i:[23]{HEX}{{3}}|f[cd]{HEX}{{2}}|fe80)"
IPV6 = rf"(?=[23Ff])(?<!\b{HEX}{{1,4}}:){IPV6_PREFIX}(?:::?{HEX}{{1,4}}+){{1,7}}+(?!:*\w|\.\d)"
MAC_ADDRESS = rf"(?={HEX}{{2}}[:-])(?<!\b{HEX}{{2}}[:-]){HEX}{{2}}(?:[:-]{HEX}{{2}}){{5}}(?![:-]?\w)"
DATE = f"{_standalone_number_pattern(*DIGIT_FIRST_PATTERNS)}|{MONTH_FIRST_PATTERN}{NUMBER_END}"

# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    PiiFormat("email", EMAIL, _pseudonymise_email),
    PiiFormat("credential", CREDENTIAL, _pseudonymise_credential),
    PiiFormat("iban", IBAN, _pseudonymise_iban),
    PiiFormat("card", CARD, _pseudonymise_card),
    PiiFormat(
        "ssn", _standalone_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn
    ),
    PiiFormat("american_phone", US_PHONE, _pseudonymise_us_phone),
    PiiFormat(
        "international_phone",
        _standalone_number_pattern(r"\+[2-9](?:[ -]?\d){7,14}"),
        _pseudonymise_international_phone,
    ),
    PiiFormat(
        "ip_address",
        _standalone_number_pattern(rf"{OCTET}(?:\.{OCTET}){{3}}"),
        _pseudonymise_ipv4,
    ),
    PiiFormat("ipv6_address", IPV6, _pseudonymise_ipv6),
    PiiFormat("hardware_address", MAC_ADDRESS, _pseudonymise_mac_address),
    PiiFormat("date", DATE, date_pseudonym),
)
# For corpora where even a mistyped card number is sensitive. Valid values get the same pseudonyms as with FORMATS.
HIGH_RECALL_FORMATS = tuple(
    fmt._replace(replace=_pseudonymise_card_lenient) if fmt.name == "card" else fmt
    for fmt in FORMATS
)
