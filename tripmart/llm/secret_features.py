"""Regex patterns that match candidate secrets, and the features used to classify them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Documented access token prefixes of widely used services.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "AIza",
    "npm_",
    "hf_",
)

# Words that are common in identifiers, placeholders and paths, but not in random credentials.
DICTIONARY_WORDS = """
    access account admin api app application args array auth base bucket build cache change changeme class client
    cloud code config connection content context data database default demo dev document domain dummy email enter
    env environ environment error event example fake false field file form function get here hidden host image index
    input insert item key list local login main manager master message model name new node none null number object
    option optional page params pass password path placeholder private process product project public read redacted
    release replace report request required resource response result root sample secret self server service session
    settings source state storage store string system table test text this time token true type undefined update user
    value variable version view with word your
""".split()

SECRET_KEYWORDS_PATTERN = (
    "password|passwd|passphrase|pwd|secret|token|key|credentials?|bearer"
)
NON_SECRET_KEYWORDS_PATTERN = "commit|revision|sha[0-9]{0,3}|md5|checksum|digest|hash|integrity|etag|uuid|guid|id|base64|version"

SAMPLE_PATH_PATTERN = r"(?i)(?<![a-z])(?:tests?|specs?|examples?|samples?|mocks?|fixtures?|docs?|readme|lock|sum)(?![a-z])"
CONFIG_PATH_PATTERN = r"(?i)(?<![a-z])(?:env|conf|config|settings|secrets?|credentials?|deploy|properties)(?![a-z])"

KNOWN_SECRET_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\\\s]{32,}+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])",
    rf"(?:{'|'.join(TOKEN_PREFIXES)})[\w-]{{20,}}+",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
)
ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:"']|[=:] )"""  # Cheap pre-check, since the next lookbehind is slow.
    rf"""(?<=(?i:{SECRET_KEYWORDS_PATTERN})["']? {{0,3}}[=:] ?["']?)"""
    r"""(?!=)[^\s"'`,;&<>(){}\[\]]{6,}+"""
)
URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{3,}+(?=@)"
LONG_TOKEN_PATTERN = r"(?<![+/])(?=[A-Za-z+/_-]*+[0-9])[\w+/-]{16,}+={0,2}(?![=:])"

# The full match is the candidate. The leading lookbehind fails fast in the middle of a word.
CANDIDATE_PATTERN = rf"(?<![\w-])(?:{'|'.join([*KNOWN_SECRET_PATTERNS, URL_PASSWORD_PATTERN, ASSIGNED_VALUE_PATTERN, LONG_TOKEN_PATTERN])})"

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 40


def build_feature_array(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the random forest's input features as an array column. Nulls are treated as empty strings."""
    value, before, after, path = (
        F.coalesce(column, F.lit("")) for column in (value, before, after, path)
    )
    before, after = F.right(before, F.lit(CONTEXT_CHARS)), F.left(
        after, F.lit(CONTEXT_CHARS)
    )
    context = F.concat_ws(" ", before, after)

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.greatest(
            F.length(value), F.lit(1)
        )

    non_dictionary_text = F.regexp_replace(
        F.lower(value), "|".join(sorted(DICTIONARY_WORDS, key=len, reverse=True)), ""
    )
    features = {
        "length": F.length(value),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "letter_digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(non_dictionary_text) / F.greatest(F.length(value), F.lit(1)),
        "issued_format": value.rlike(f"^(?:{'|'.join(KNOWN_SECRET_PATTERNS)})"),
        "sample_path": path.rlike(SAMPLE_PATH_PATTERN),
        "config_path": path.rlike(CONFIG_PATH_PATTERN),
        "named_secret": before.rlike(
            rf"(?i)(?:{SECRET_KEYWORDS_PATTERN})\W{{1,6}}$|://[^\s:/@]+:$"
        ),
        "named_harmless": before.rlike(
            rf"(?i)(?<![a-z])(?:{NON_SECRET_KEYWORDS_PATTERN})\W{{1,6}}$"
        ),
        "secret_neighbours": F.regexp_count(
            context, F.lit(f"(?i){SECRET_KEYWORDS_PATTERN}")
        ),
        "harmless_neighbours": F.regexp_count(
            context, F.lit(rf"(?i)\b(?:{NON_SECRET_KEYWORDS_PATTERN})\b")
        ),
    }
    return F.array(*(column.cast("double") for column in features.values()))
