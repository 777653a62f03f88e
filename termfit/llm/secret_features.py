"""Candidate patterns and classifier features for separating secrets from false positives."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    right,
    struct,
    substring_index,
    try_divide,
)

from termfit.llm.expressions import let

_TOKEN_CHAR = r"[\w+/-]"

# Java regular expressions for candidate secrets. They deliberately favour recall over precision.
_CANDIDATE_ALTERNATIVES = (
    # A private key block.
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[\w+/=]{16,}+){1,200}+"
    r"(?:[\s\w+/=]{0,32}+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    # A JSON web token.
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    # A quoted value after = or :.
    r"""(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
    # An unquoted value after a password keyword.
    r"""(?<=[=:] ?)(?<=(?i:password|passwd|pwd) ?[=:] ?)[^\s"'&;,]{6,}+""",
    # The password in a URL.
    r"(?<=:)[^\s:/@]{6,}+(?=@)",
    # A long token that is not a plain word.
    rf"(?={_TOKEN_CHAR}{{16}})(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?!{_TOKEN_CHAR})){_TOKEN_CHAR}++(?:==?(?![\w\"']))?",
)
CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR})(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})"

# Words that are common in identifiers, file names and placeholders.
DICTIONARY = """
    about access account action admin after application array article before block buffer build
    cache change check class client code config connect content control count create data default
    delete demo document download dummy element error event example factory fake field file filter
    form from function goes handle header here home image index info input insert item json line
    list load local main manager message method model module name news number object option output
    package page parse password path placeholder post private product project property public query
    read redacted release replace report request response result sample search secret server service
    session setting source state static store string system table test text this time token type
    update user util value version view with write your
""".split()

# Key prefixes of widely used services.
_VENDOR_PREFIX_PATTERN = r"^(AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|eyJ|-----BEGIN)"

# Keywords directly before a candidate that indicate a credential or a benign value.
_CREDENTIAL_PATTERN = "token|secret|passw|pwd|key|credential|bearer|auth"
_BENIGN_PATTERN = (
    r"\bsha\d*\b|md5|hash|checksum|digest|commit|etag|integrity|base64|(\b|_|[gu]u)id\b"
)
# Keywords near a candidate that indicate a dummy value.
_DUMMY_PATTERN = r"\b(example|sample|dummy|fake|placeholder)\b(?!\.\w)"

# Path categories: tests and examples, generated files, and configuration files.
_PATH_CATEGORY_PATTERNS = (
    r"(\b|_)(tests?|specs?|fixtures?|examples?|samples?|mocks?)(\b|_)(?!\.(com|org|net))",
    r"(lock(\.json)?|\.sum|\.min\.js|\.map|\.svg)$",
    r"\.env|config|settings|credentials|secrets",
)


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a feature array of doubles from a candidate, its surrounding text and its file path."""
    inputs = struct(
        value.alias("value"),
        lower(substring_index(right(before, lit(64)), "\n", -1)).alias("before"),
        lower(substring_index(left(after, lit(32)), "\n", 1)).alias("after"),
        lower(path).alias("path"),
    )

    def build_feature_array(candidate: Column) -> Column:
        groups = (
            [length(candidate.value), candidate.value.rlike(_VENDOR_PREFIX_PATTERN)],
            _character_features(candidate.value),
            [
                _match_ratio(
                    lower(candidate.value),
                    "|".join(sorted(DICTIONARY, key=len, reverse=True)),
                )
            ],
            [candidate.path.rlike(pattern) for pattern in _PATH_CATEGORY_PATTERNS],
            _context_features(candidate.before, candidate.after),
        )
        return array(
            *(coalesce(x.cast("double"), lit(0.0)) for xs in groups for x in xs)
        )

    return let(inputs, build_feature_array)


def _character_features(value: Column) -> list[Column]:
    transitions = (
        r"[a-z](?=[A-Z])",
        r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
        r"(?i)[b-df-hj-np-tv-xz](?=[b-df-hj-np-tv-xz]{2})",
        r"(.)(?=\1)",
    )
    char_classes = (r"\d", "[A-Z]", r"[\dA-Fa-f]", r"[\W_]", "[aeiou]")
    return [_match_ratio(value, pattern) for pattern in (*transitions, *char_classes)]


def _context_features(before: Column, after: Column) -> list[Column]:
    return [
        before.rlike(rf"({_CREDENTIAL_PATTERN})\w*\W*(is\W+)?$"),
        before.rlike(rf"({_BENIGN_PATTERN})\w*\W*(is\W+)?$"),
        before.rlike(r"""[=:]\s*["']?$"""),
        before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
        concat_ws(" ", before, after).rlike(_DUMMY_PATTERN),
    ]


def _match_ratio(value: Column, pattern: str) -> Column:
    """Return the fraction of characters in ``value`` matched by ``pattern``."""
    return 1 - try_divide(length(regexp_replace(value, pattern, "")), length(value))
