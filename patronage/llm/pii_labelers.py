"""Patterns that find candidate PII spans, and the labelers that vote on each candidate.

A labeler votes 1 for PII, -1 for not PII, or 0 to abstain. Labelers can be noisy:
`weak_supervision` estimates their reliability from how often they agree.

Patterns use possessive quantifiers or lookbehind guards wherever this does not change their
matches, so that a long run of digits or letters cannot overflow the stack or take quadratic time.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers: common names, and known prefixes of email providers, cards, calling codes and keys.
GIVEN_NAMES = """
    Ahmed Alejandro Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Catherine Charles
    Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima François Hans Isabel Jacques
    James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura
    Linda Lucía Luis Lukas Manuel Maria María Marie Mark Mary Matthew Michael Miguel Mohammed Monika
    Nathalie Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre Priya Richard Robert Sabine
    Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia
    García González Hoffmann Johnson Jones Khan Kim Kumar Laurent Lee Leroy López Martin Martínez
    Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Petit Rodríguez Sánchez Schmidt Schneider
    Singh Smith Taylor Wagner Wang Weber Williams Wilson
""".split()
_MAIL_SERVICES = "aol|gmail|gmx|hotmail|icloud|mail|orange|outlook|proton|web|yahoo"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65"
_CALLING_CODES = "1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|sk_live_|xox[abp]-"
_RESERVED_NETWORKS = r"0|10|127|169\.254|192\.168|255"
_STREET_TYPES = "Street|Avenue|Road|Boulevard|Lane|Drive|Court|Place|St|Ave|Rd|Blvd"
_PLACEHOLDERS = "changeme|example|redacted|your|xxxx"

# Context words suggesting that the following number or name is not PII.
_IMPERSONAL_CUES = (
    "version|release|build|isbn|issn|doi|sku|invoice|order|section|chapter|figure"
)
# Context words suggesting a specific kind of PII.
_CARD_CUES = "card|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_CUES = "tel|phone|call|mobile|fax|telefon|téléphone|teléfono"
_SECRET_WORDS = "password|passwd|pwd|secret|token|api[_-]?key"

_NEVER_MATCH_PATTERN = "(?!)"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_FIRST_NAME_PATTERN = r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Mr|Mrs|Ms)"


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    Attributes:
        name: label assigned to spans of this kind.
        needs: cheap prefilter regex that a text must match to contain a candidate.
        pattern: regex whose leftmost, non-overlapping matches are the candidates.
        form: regex labeler, which votes on a candidate's format.
        listed: regex that triggers a positive gazetteer vote.
        unlisted: regex that triggers a negative gazetteer vote if `listed` does not match.
        cues: words that trigger a positive context vote when they appear shortly before a span.
        base: whether the format check alone accepts or rejects a candidate.
    """

    name: str
    needs: str
    pattern: str
    form: Callable[[Column], Column]
    listed: str
    unlisted: str
    cues: str
    base: bool = False

    def votes(self, value: Column, left_context: Column) -> Column:
        """Return the regex, gazetteer and context votes for a candidate and its preceding text."""
        has_cue = left_context.rlike(
            rf"(?iuU)(?<!\p{{L}})(?:{self.cues})\b\W*(?:\w{{1,6}}\W+){{0,2}}\z"
        )
        has_impersonal_cue = left_context.rlike(rf"(?i)\b(?:{_IMPERSONAL_CUES})\W*\z")
        gazetteer_vote = _vote(value.rlike(self.listed), value.rlike(self.unlisted))
        return array(
            self.form(value), gazetteer_vote, _vote(has_cue, has_impersonal_cue)
        )


def _vote(is_positive: Column, is_negative: Column | bool = True) -> Column:
    return when(is_positive, 1).when(lit(is_negative), -1).otherwise(0)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _vote_email_format(value: Column) -> Column:
    return _vote(value.contains("@"))


def _vote_ip_format(value: Column) -> Column:
    return _vote(
        value.rlike(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|\z)){4}\z"
        )
    )


def _vote_card_format(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return weighted - when(weighted > 9, 9).otherwise(0)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return _vote(when(length(_extract_digits(value)).between(12, 19), passes_luhn))


def _vote_phone_format(value: Column) -> Column:
    return _vote(length(_extract_digits(value)).between(9, 15))


def _vote_local_phone_format(value: Column) -> Column:
    return _vote(value.rlike(r"^\(?[2-9]"))


def _vote_national_id_format(value: Column) -> Column:
    return _vote(~value.rlike("^(?:000|666|9)|-00-|-0000"))


def _vote_iban_format(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return _vote(aggregate(split(rotated, ""), lit(0), update_mod97) == 1)


def _vote_secret_format(value: Column) -> Column:
    return _vote(
        value.rlike("^(?=.*[0-9])(?=.*[A-Za-z])|^[A-Z]{20}"), value.rlike(r"^[a-z]+\z")
    )


def _vote_name_format(value: Column) -> Column:
    return _vote(
        value.rlike(r" \p{Lu}\. "), value.rlike(r"^(\S+) \1\z|^\S\S |\s\S\S\z")
    )


def _vote_address_format(value: Column) -> Column:
    return _vote(value.rlike("^[1-9]"))


PII_KINDS = (
    PiiKind(
        name="email",
        needs="@",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        form=_vote_email_format,
        listed=rf"(?i)@(?:{_MAIL_SERVICES})[0-9]*\.",
        unlisted="(?i)^(?:no-?reply|info|support|sales)@",
        cues="e-?mail|mail|contact|write|courriel|correo",
        base=True,
    ),
    PiiKind(
        name="ip",
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        form=_vote_ip_format,
        listed=rf"^(?!(?:{_RESERVED_NETWORKS})\.)[0-9]{{2,3}}\.",
        unlisted=rf"^(?:{_RESERVED_NETWORKS})\.",
        cues="ip|host|server|client|address",
        base=True,
    ),
    PiiKind(
        name="card",
        needs="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        form=_vote_card_format,
        listed=f"^(?:{_CARD_ISSUERS}).{{11}}",
        unlisted="",
        cues=_CARD_CUES,
        base=True,
    ),
    PiiKind(
        name="phone",
        needs="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        form=_vote_phone_format,
        listed=rf"^\+(?:{_CALLING_CODES}).{{8}}",
        unlisted=r"^\+0",
        cues=_PHONE_CUES,
        base=True,
    ),
    # The next two also catch numbers adjacent to other numbers, where the patterns above overmatch.
    PiiKind(
        name="card_number",
        needs="[0-9]",
        pattern=r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        form=_vote_card_format,
        listed=_NEVER_MATCH_PATTERN,
        unlisted=f"^(?!{_CARD_ISSUERS})",
        cues=_CARD_CUES,
    ),
    PiiKind(
        name="local_phone",
        needs="[0-9]",
        pattern=r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![\w-])",
        form=_vote_local_phone_format,
        listed=_NEVER_MATCH_PATTERN,
        unlisted=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        name="national_id",
        needs="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        form=_vote_national_id_format,
        listed=_NEVER_MATCH_PATTERN,
        unlisted=_NEVER_MATCH_PATTERN,
        cues="ssn|social security|national id|tax id",
    ),
    PiiKind(
        name="iban",
        needs="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        form=_vote_iban_format,
        listed=f"^(?:{_IBAN_COUNTRIES})",
        unlisted="",
        cues="iban|account|konto|compte|cuenta",
    ),
    PiiKind(
        name="secret",
        needs="[=:]",
        pattern=rf"""(?<=[=: "'])(?<=(?i:{_SECRET_WORDS})["']? ?[=:] ?["']?)[^\s"',;]{{6,}}+""",
        form=_vote_secret_format,
        listed=f"^(?:{_KEY_PREFIXES})",
        unlisted=f"(?i){_PLACEHOLDERS}",
        cues=_SECRET_WORDS,
    ),
    PiiKind(
        name="access_key",
        needs=r"[_-]|A[KS]IA|AIza",
        pattern=rf"\b(?:{_KEY_PREFIXES})(?=[A-Za-z_-]{{0,40}}[0-9])[\w-]{{16,}}+",
        form=_vote_secret_format,
        listed=f"^(?!.*(?i:{_PLACEHOLDERS}))(?:{_KEY_PREFIXES})",
        unlisted="",
        cues=f"key|{_SECRET_WORDS}",
    ),
    PiiKind(
        name="address",
        needs="[0-9]",
        pattern=rf"\b[0-9]{{1,5}} (?:{_CAPITALISED_WORD_PATTERN} ){{1,3}}(?:{_STREET_TYPES})\b",
        form=_vote_address_format,
        listed=rf" (?:{_STREET_TYPES})\z",
        unlisted=_NEVER_MATCH_PATTERN,
        cues="address|lives|living|resides|ship|deliver",
    ),
    PiiKind(
        name="name",
        needs="",
        pattern=rf"{_FIRST_NAME_PATTERN} (?:\p{{Lu}}\. )?{_CAPITALISED_WORD_PATTERN}(?!\p{{L}})",
        form=_vote_name_format,
        listed=rf"^(?:{'|'.join(GIVEN_NAMES)}) (?:\S\. )?(?:{'|'.join(FAMILY_NAMES)})\z",
        unlisted=rf"^(?!(?:{'|'.join(GIVEN_NAMES)}) |.* (?:{'|'.join(FAMILY_NAMES)})\z)",
        cues="mr|mrs|ms|dr|prof|dear|name|signed|herr|frau|monsieur|madame|señor|señora",
    ),
)
