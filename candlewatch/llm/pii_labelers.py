"""PII type definitions and the noisy labeling functions that vote on each candidate span.

Patterns are Java regular expressions. They use possessive quantifiers and match only from the start of a run, so
each takes linear time and does not recurse, even on very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, when

# Gazetteers: common given names, mail providers, street types, and the prefixes of well-known access keys.
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrea|Anna|Antonio|Barbara|Bob|Camille|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth"
    "|Emily|Emma|Fatima|Francisco|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan"
    "|Julia|Jürgen|Karen|Klaus|Laura|Linda|Louis|Lucía|Luis|Lukas|Manuel|Maria|María|Marie|Mark|Mary|Michael|Michel"
    "|Mohammed|Monika|Nicolas|Olivia|Patricia|Paul|Pedro|Peter|Pierre|Priya|Richard|Robert|Sabine|Sarah|Sofia|Sophie"
    "|Stefan|Susan|Thomas|Ursula|Wei|William|Wolfgang"
)
_MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|mail|orange|outlook|proton|yahoo"
_STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Square|St|Street|Terrace|Way"
_KEY_PREFIXES = "AIza|AKIA|ASIA|ghp_|glpat-|sk-|sk_live_|xox[bp]-"
# Capitalized words that are not names: sentence starters, honorifics, and place or institution keywords.
_SENTENCE_STARTERS = "A|An|And|Ask|At|By|Call|Contact|Dear|For|Frau|From|Hello|Herr|Hi|In|Madame|Monsieur|Señor|Señora|The|To"
_TITLES = "Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
_INSTITUTIONS = f"Bank|City|College|Company|Foundation|Hospital|Inc|License|Ltd|Park|School|University|{_STREET_TYPES}"

# Context words that precede a phone number, and those that precede a non-personal identifier.
_PHONE_CUES = "call|cell|fax|handy|mobile|móvil|phone|tel|tél|telefon|teléfono|telephone|téléphone"
_IDENTIFIER_CUES = "build|checksum|commit|hash|invoice|isbn|md5|order|part|release|serial|sha1|sha256|sku|version"

_NEVER_MATCH = "(?!)"
_DIGITS = "regexp_replace(span, '[^0-9]', '')"
# Digit sum of 2 * d for d from 0 to 9. The Luhn check substitutes it for every second digit from the right.
_LUHN_DOUBLED_DIGITS = "0246813579"
_LUHN = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, place) ->"
    f" int(if(place % 2 = 0, digit, translate(digit, '0123456789', '{_LUHN_DOUBLED_DIGITS}')))), 0, (sum, digit) -> sum + digit)"
)


@dataclass(frozen=True)
class PiiKind:
    """Candidate extraction and labeling rules for one PII type.

    Attributes:
        pattern: regex that extracts candidates as leftmost, non-overlapping matches.
        needs: cheap SQL prefilter on ``text`` and ``has_digit`` that must hold for the pattern to match.
        check: for base kinds, the SQL predicate on ``span`` that determines the label.
        shape: for all other kinds, a regex for the strict format of a span.
        listed: regex that finds a gazetteer entry in a span.
        excluded: regex that finds a known false positive or a placeholder in a span.
        cues: context words that typically precede a span of this kind.
    """

    name: str
    pattern: str
    needs: str
    check: str | None = None
    shape: str = _NEVER_MATCH
    listed: str = _NEVER_MATCH
    excluded: str = _NEVER_MATCH
    cues: str = _NEVER_MATCH


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        check="true",
        listed=f"(?i)@(?:{_MAIL_PROVIDERS})",
        cues="contact|correo|courriel|e-mail|email|mail|write",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="has_digit",
        check="forall(split(span, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))",
        excluded=r"^(?:0|127|255)\.",
        cues="address|client|host|ip|server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs="has_digit",
        check=f"if(length({_DIGITS}) BETWEEN 14 AND 19, {_LUHN} % 10 = 0, false)",
        listed="^(?:4|5[1-5]|3[47]|6011).{11}",
        cues="amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="contains(text, '+')",
        check=f"length({_DIGITS}) BETWEEN 10 AND 15",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "tel",
        r"(?<![\w+.-])(?:(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}|0[1-9](?:[ .][0-9]{2}){4})"
        r"(?![ .-]?[0-9])",
        needs="has_digit",
        shape=r"\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        excluded=r"^\(?8(?:00|88|77|66)\b",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "mailbox",
        r"(?i)(?<![\w.])[\w.]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z][\w-]++)++",
        needs=r"text RLIKE r'(?i)[\[( ]at[\]) ]'",
        shape=r"(?i).*[\[(]at[\])].*|.* dot (?:com|de|edu|es|fr|net|org)",
        listed=rf"(?i)\b(?:{_MAIL_PROVIDERS})\b",
        excluded=r"(?i) at [\w-]+\.",
        cues="contact|e-mail|email|mail|reach|write",
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        needs="has_digit",
        shape="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        excluded="^(?:000|666|9)|^...-00|0000$",
        cues="social security|ssn|taxpayer",
    ),
    PiiKind(
        "address",
        r"(?<![\w.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        needs="has_digit",
        shape=rf"[1-9][0-9]* \p{{L}}+ (?:{_STREET_TYPES})",
        listed=rf" (?:{_STREET_TYPES})\b",
        cues="address|adresse|dirección|live|lives|resides|ship",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_SENTENCE_STARTERS}|{_TITLES})\b)"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\.)?(?:[ -]\p{Lu}\p{Ll}++){1,2}+",
        needs="true",
        shape=r"\p{L}+ \p{Lu}\. .*",
        listed=f"^(?:{_GIVEN_NAMES})[ -]",
        excluded=rf"^(\p{{L}}++) \1\b|\b(?:{_INSTITUTIONS})\b",
        cues=f"author|contact|customer|dear|name|named|nom|nombre|patient|regards|signed|sincerely|{_TITLES}",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        needs="has_digit",
        shape=r"A[KS]IA[0-9A-Z]{16}|ghp_\w{36}",
        listed=f"^(?:{_KEY_PREFIXES})",
        excluded="(?i)changeme|dummy|example|placeholder|xxxx",
        cues="api_key|apikey|bearer|contraseña|key|passwd|password|passwort|pwd|secret|token",
    ),
)
BASE_KINDS = tuple(kind for kind in KINDS if kind.check)


def by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    """Select the ``build_expr`` result for each candidate's ``kind``, which is an index into ``KINDS``."""
    return coalesce(
        *(
            when(col("kind") == index, build_expr(kind))
            for index, kind in enumerate(KINDS)
        )
    )


def votes() -> dict[str, Column]:
    """Return each labeler's vote column: 1 for PII, -1 for non-PII, 0 to abstain.

    The expressions read the candidate columns ``kind``, ``span`` and ``valid``, and the ``before`` and ``after`` context.
    """
    span = col("span")
    before = col("before")
    after = col("after")
    is_well_formed = by_kind(lambda kind: span.rlike(f"^(?:{kind.shape})$"))
    is_embedded = before.rlike(r"(?:[\p{L}\p{N}/_]|[0-9][ .-])\z") | after.rlike(
        r"^[\p{L}\p{N}/_@]"
    )
    return {
        "regex": coalesce(2 * col("valid").cast("int") - 1, is_well_formed.cast("int")),
        "gazetteer": by_kind(lambda kind: span.rlike(kind.listed)).cast("int"),
        "stop_list": -by_kind(lambda kind: span.rlike(kind.excluded)).cast("int"),
        "cue": by_kind(lambda kind: _has_preceding_cue(before, kind.cues)).cast("int"),
        "surroundings": -(
            is_embedded | _has_preceding_cue(before, _IDENTIFIER_CUES)
        ).cast("int"),
    }


def traits() -> list[Column]:
    """Return the binary (0 or 1) features that the final classifier uses in addition to the votes."""
    span, before = col("span"), col("before")
    flags = (
        length(span) >= 12,
        length(span) >= 24,
        before.rlike("""[:=] ?["']?\\z"""),
        before.rlike(r"\n\z"),
    )
    return [flag.cast("int") for flag in flags]


def _has_preceding_cue(before: Column, cues: str) -> Column:
    """Check whether any of ``cues`` appears in the last three words of ``before``."""
    return before.rlike(rf"(?iU)\b(?:{cues})\b(?:\W++\w++){{0,2}}\W*+\z")
