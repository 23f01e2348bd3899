"""PII kind definitions: a candidate pattern and three labeling rules for each kind.

Patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a
character run, so very long words or numbers take linear time and cannot overflow the stack. Labeling
rules are SQL predicates on a candidate's ``value`` and the text ``before`` and ``after`` it.
"""

from dataclasses import dataclass

from shiftsignal.functions.text import literal, is_in

# Lowercase gazetteers.
_GIVEN_NAMES = """
    ahmed aisha alejandro alexander alice amanda andrea andreas andrew angela anna anne anthony
    antonio barbara brian camille carlos carmen catherine charles christian christine christopher
    claire claudia daniel david diego dmitri elena elizabeth emily emma fatima fernando francesca
    francisco françois frank gabriel george giovanni giulia hans helen helga hiroshi isabel isabelle
    ivan jacques james jane javier jean jennifer jessica johann john jorge josé joseph juan julia
    julie jürgen karen karl katharina kevin klaus laura linda lisa louis lucía luis manuel margaret
    maria maría marie martin mary matthew michael michel miguel mohammed monika nancy nathalie
    nicolas olga oliver omar pablo patricia patrick paul pedro peter petra philippe pierre priya
    rachel rahul richard robert sabine samuel sandra sarah sofia sophie stefan stephen steven susan
    thomas ursula wei william wolfgang yuki
"""
_NON_PERSON_WORDS = """
    academy airport association avenue bank center centre church college company corporation council
    county foundation hospital hotel institute island library licence license museum park public
    river road saint school society square station street university
"""
_TOP_LEVEL_DOMAINS = """
    at au be br ca ch cn com de edu es eu fr gov in info io it jp net nl org ru uk us
"""
_FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp"
_SECRET_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)
_STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
_UNAMBIGUOUS_STREET_TYPES = "avenue ave boulevard blvd lane road rd street"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_WORDS = "split(lower(value), ' ')"
_HAS_DIGIT = "has_digit"


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates for a labeler's vote. ``no`` takes precedence; if neither holds, it abstains."""

    yes: str = "false"
    no: str = "false"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex whose leftmost, non-overlapping matches are the candidate spans.
        possible: Cheap prefilter on the whole text. If it is false, there are no candidates.
        checked: Validation predicate that overrides the classifier for a *base* kind. None for
            kinds that use the classifier.
    """

    pattern: str
    possible: str
    regex: LabelingRule
    gazetteer: LabelingRule
    context: LabelingRule
    checked: str | None = None


def _value_matches(pattern: str) -> str:
    return f"value RLIKE {literal(f'^(?:{pattern})$')}"


def _preceded_by(keywords: str) -> str:
    """Build a predicate that checks for a keyword in the three words before the candidate."""
    pattern = rf"(?iuU)\b(?:{'|'.join(keywords.split())})(?:\W++\w++){{0,2}}\W*+\z"
    return f"before RLIKE {literal(pattern)}"


def _context_matches(side: str, pattern: str) -> str:
    return f"{side} RLIKE {literal('(?iuU)' + pattern)}"


def _has_word(gazetteer: str) -> str:
    return f"exists({_WORDS}, word -> {is_in('word', gazetteer.split())})"


def _has_suffix(gazetteer: str) -> str:
    return is_in("lower(substring_index(value, '.', -1))", gazetteer.split())


_HAS_VALID_OCTETS = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)
_PASSES_LUHN_CHECK = f"""length({_DIGITS}) BETWEEN 12 AND 19 AND aggregate(
    transform(
        regexp_extract_all(reverse(value), '[0-9]', 0),
        (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, n) -> total + n - if(n > 9, 9, 0)) % 10 = 0"""
_HAS_VALID_PHONE_LENGTH = f"length({_DIGITS}) BETWEEN 9 AND 15"
_PHONE_CONTEXT_RULE = LabelingRule(
    _preceded_by(
        "call cell fax mobile móvil phone tel telefon teléfono telephone téléphone"
    ),
    _preceded_by("invoice isbn order part serial sku"),
)

# Order matters: it breaks ties between spans with the same start offset.
PII_KINDS = {
    "email": PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        LabelingRule(_value_matches(r"[A-Za-z0-9][^@]*+@.+\.[A-Za-z]{2,}+")),
        LabelingRule(_has_suffix(_TOP_LEVEL_DOMAINS), _has_suffix(_FILE_EXTENSIONS)),
        LabelingRule(
            _preceded_by("contact correo courriel email kontakt mail mailto write")
        ),
        checked="true",
    ),
    "ip": PiiKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _HAS_DIGIT,
        LabelingRule(_HAS_VALID_OCTETS, f"NOT {_HAS_VALID_OCTETS}"),
        LabelingRule(no=_value_matches(r"(?:0|10|127|192\.168|255)\..*")),
        LabelingRule(
            _preceded_by("address client host ip server"),
            _preceded_by("build release section version"),
        ),
        checked=_HAS_VALID_OCTETS,
    ),
    "card": PiiKind(
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _HAS_DIGIT,
        LabelingRule(_PASSES_LUHN_CHECK, f"NOT ({_PASSES_LUHN_CHECK})"),
        LabelingRule(_value_matches("(?:2[2-7]|3[47]|4|5[1-5]|6011|65).*")),
        LabelingRule(
            _preceded_by("card carte karte mastercard tarjeta visa"),
            _preceded_by("isbn order tracking"),
        ),
        checked=_PASSES_LUHN_CHECK,
    ),
    "phone": PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(text, '+')",
        LabelingRule(_HAS_VALID_PHONE_LENGTH, f"NOT ({_HAS_VALID_PHONE_LENGTH})"),
        LabelingRule(_value_matches(r"\+(?:1|3[1-49]|4[1346-9]|5[25]|61|8[16]|91).*")),
        _PHONE_CONTEXT_RULE,
        checked=_HAS_VALID_PHONE_LENGTH,
    ),
    "local_phone": PiiKind(
        r"[(0-9](?<![\w+().-].)(?<![0-9)] .)[0-9]{1,4}+\)?(?:[ .-][0-9]{2,8}+){2,4}+(?![\w-])",
        _HAS_DIGIT,
        LabelingRule(
            _value_matches(
                r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
            ),
            f"length({_DIGITS}) NOT BETWEEN 9 AND 11",
        ),
        LabelingRule(no=_value_matches(r"\(?8(?:00|33|44|55|66|77|88)\b.*")),
        _PHONE_CONTEXT_RULE,
    ),
    "national_id": PiiKind(
        r"[0-9](?<![\w-].)[0-9]{2}(-?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        _HAS_DIGIT,
        LabelingRule(_value_matches(".{3}-.{2}-.{4}")),
        LabelingRule(no=_value_matches("(?:000|666|9).*|.{3}-?00.*|.*0000")),
        LabelingRule(
            _preceded_by("insurance security ssn taxpayer"), _PHONE_CONTEXT_RULE.no
        ),
    ),
    "address": PiiKind(
        r"[0-9](?<![\w.-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){1,3}"
        rf" (?:{'|'.join(_STREET_TYPES.split())})\b",
        _HAS_DIGIT,
        LabelingRule(
            no=_value_matches("(?:19|20)[0-9]{2} .* (?:Court|Drive|Place|Way)")
        ),
        LabelingRule(_has_word(_UNAMBIGUOUS_STREET_TYPES)),
        LabelingRule(
            _preceded_by("address live lives")
            + " OR "
            + _context_matches("after", r"^,? (?:apt|suite)\b")
        ),
    ),
    "secret": PiiKind(
        r"(?<![\w-])(?=[\w-]{18})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        _HAS_DIGIT,
        LabelingRule(
            no=_value_matches(r"(?:[A-Za-z]{2,12}+[_-]){3}.*|[A-Za-z]++[0-9]{1,4}")
        ),
        LabelingRule(
            _value_matches(f"(?:{'|'.join(_SECRET_PREFIXES.split())}).{{16,}}")
        ),
        LabelingRule(
            _context_matches(
                "before",
                r"""(?:key|password|secret|token)["']? ?[=:] ?["']?\z|\bbearer \z""",
            ),
            _preceded_by("checksum commit md5 revision sha1 sha256 uuid"),
        ),
    ),
    "name": PiiKind(
        r"(?=\p{Lu})(?<!\p{L})(?!(?:Dear|Dr|Frau|Hello|Herr|Hi|Madame|Monsieur|Mrs?|Ms|Señora?) )"
        r"(\p{Lu}\p{Ll}++)(?! \1\b)(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}+(?!\p{L})",
        "true",
        LabelingRule(
            _value_matches(r"\S+ \p{Lu}\. \S+")
            + " AND "
            + _context_matches("before", r"[\p{Ll},] \z")
        ),
        LabelingRule(_has_word(_GIVEN_NAMES), _has_word(_NON_PERSON_WORDS)),
        LabelingRule(
            _context_matches(
                "before",
                r"\b(?:(?:dr|mrs?|ms|prof)\.?|dear|frau|herr|madame|monsieur|señora?|name is) \z",
            ),
            _context_matches("after", r"^,? (?:corp|gmbh|inc|llc|ltd)\b"),
        ),
    ),
}
