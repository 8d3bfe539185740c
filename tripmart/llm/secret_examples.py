"""Synthetic labelled findings for training the secret filter until a team has triaged its own.

Real secrets cannot be shipped, so every value is randomly generated to resemble either a credential or a common
false positive. None of them is a valid credential.
"""

from __future__ import annotations

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.secret_features import DICTIONARY_WORDS, TOKEN_PREFIXES
from tripmart.llm.tables import create_literal_table, read_table
from tripmart.sources.files import Folder

TRIAGED_TABLE = "triaged_findings"

HEX = "0123456789abcdef"
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits

SECRET_NAMES = (
    "password",
    "passwd",
    "db_pwd",
    "secret",
    "client_secret",
    "token",
    "authToken",
    "api_key",
    "apikey",
)
NON_SECRET_NAMES = (
    "commit",
    "revision",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "hash",
    "etag",
    "request_id",
    "uuid",
)
ASSIGNMENT_TEMPLATES = ("{}=", "{} = ", '{} = "', "{}='", "{}: ", '"{}": "')
PLACEHOLDER_WORDS = (
    "your",
    "example",
    "changeme",
    "placeholder",
    "dummy",
    "sample",
    "redacted",
    "test",
    "required",
)

NEUTRAL_PATHS = (None, None, "web/page", "forum/thread", "src/main.py", "notes.txt")
CONFIG_PATHS = (".env", "config/settings.yml", "deploy/credentials.json")
SAMPLE_PATHS = (
    "docs/guide.md",
    "tests/fixtures/data.json",
    "examples/client.py",
    "package-lock.json",
    "go.sum",
)


def load_labelled_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus folder's ``triaged_findings`` table, falling back to synthetic examples if it is missing."""
    if Folder(spark, folder).has(f"{TRIAGED_TABLE}.parquet"):
        return read_table(spark, folder, TRIAGED_TABLE)
    return generate_example_findings(spark)


def generate_example_findings(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings, half of them secrets, with the schema that ``train_secret_filter`` expects."""
    rng = random.Random(seed)
    rows = [_generate_finding(rng, is_secret=i % 2 == 0) for i in range(count)]
    return create_literal_table(
        spark,
        rows,
        "value string, before string, after string, path string, is_secret boolean",
    )


def _generate_finding(rng: random.Random, is_secret: bool) -> dict[str, object]:
    value, prefix = _generate_secret(rng) if is_secret else _generate_non_secret(rng)
    likely_paths, unlikely_paths = (
        (CONFIG_PATHS, SAMPLE_PATHS) if is_secret else (SAMPLE_PATHS, CONFIG_PATHS)
    )
    (paths,) = rng.choices([NEUTRAL_PATHS, likely_paths, unlikely_paths], [6, 3, 1])
    suffix = (
        prefix[-1] if prefix.endswith(('"', "'")) else "@db.example" * ("://" in prefix)
    )
    return {
        "value": value,
        "before": f"{_random_text(rng)} {rng.choice([prefix, prefix, prefix.upper()])}",
        "after": f"{suffix} {_random_text(rng)}",
        "path": rng.choice(paths),
        "is_secret": is_secret,
    }


def _generate_secret(rng: random.Random) -> tuple[str, str]:
    """Return a synthetic secret and the text that immediately precedes it."""
    secret_assignment = rng.choice(ASSIGNMENT_TEMPLATES).format(
        rng.choice(SECRET_NAMES)
    )
    random_value = _random_string(
        rng, rng.choice([HEX, HEX, HEX.upper(), BASE62, BASE62 + "+/"]), 12, 64
    )
    known_format_value = rng.choice(
        [
            "AKIA" + _random_string(rng, BASE32, 16, 16),
            rng.choice(TOKEN_PREFIXES) + _random_string(rng, BASE62, 24, 48),
            ".".join("eyJ" + _random_string(rng, BASE62, 20, 60) for _ in range(3)),
            "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format(
                "PRIVATE KEY", _random_string(rng, BASE62 + "+/", 64, 200)
            ),
        ]
    )
    return rng.choice(
        [
            (random_value, secret_assignment),
            (random_value, secret_assignment),
            (random_value, rng.choice([secret_assignment, "Authorization: Bearer "])),
            (
                _random_string(rng, BASE62 + "!#%*", 8, 20),
                rng.choice([secret_assignment, secret_assignment, "postgres://app:"]),
            ),
            (known_format_value, secret_assignment),
            (known_format_value, ""),
            (known_format_value, ""),
        ]
    )


def _generate_non_secret(rng: random.Random) -> tuple[str, str]:
    secret_assignment = rng.choice(ASSIGNMENT_TEMPLATES).format(
        rng.choice(SECRET_NAMES)
    )
    non_secret_assignment = rng.choice([*ASSIGNMENT_TEMPLATES, "{} "]).format(
        rng.choice(NON_SECRET_NAMES)
    )
    words = rng.sample(DICTIONARY_WORDS, rng.randint(3, 5))
    digest = rng.choice(
        [_random_string(rng, HEX, 16, 64), str(uuid.UUID(int=rng.getrandbits(128)))]
    )
    placeholder = rng.choice("_-.").join(
        [rng.choice(PLACEHOLDER_WORDS), *words[: rng.randint(0, 3)]]
    )
    return rng.choice(
        [
            (digest, non_secret_assignment),
            (digest, ""),
            (
                _random_string(rng, BASE62 + "+/", 24, 120),
                rng.choice([non_secret_assignment, "data:image/png;base64,", ""]),
            ),
            (
                _random_string(rng, string.digits, 16, 24),
                rng.choice([non_secret_assignment, "", ""]),
            ),
            (rng.choice("_-/").join([*words, str(rng.randint(1, 2030))]), ""),
            (
                rng.choice([placeholder, placeholder.upper()]),
                rng.choice([secret_assignment, secret_assignment, "postgres://user:"]),
            ),
            (
                rng.choice(
                    [".".join(words[:2]), words[0] + words[1].title(), words[0]]
                ),
                secret_assignment,
            ),
            (rng.choice("xX*0.") * rng.randint(6, 40), secret_assignment),
        ]
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_text(rng: random.Random) -> str:
    use_dictionary = rng.random() < 0.5
    words = (
        (
            rng.choice(DICTIONARY_WORDS)
            if use_dictionary
            else _random_string(rng, string.ascii_lowercase, 2, 9)
        )
        for _ in range(5)
    )
    return " ".join(words)
