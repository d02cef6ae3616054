"""Synthetic labelled findings for training the secret filter when no labelled data is available.

No value is a real credential. Values are randomly generated to match published credential formats
or patterns that commonly cause false positives in secret scanners.
"""

from datetime import UTC, datetime
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyguard.llm.secret_candidates import DICTIONARY_WORDS, MESSAGE_WORDS

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits
_BASE64_ALPHABET = _ALPHANUMERIC + "+/"

# Prefix, alphabet and length of tokens that can be recognised without any context.
_PREFIXED_FORMATS = (
    ("AKIA", ascii_uppercase + "234567", 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 50),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("eyJ", _ALPHANUMERIC + "._-", 140),
    ("-----BEGIN PRIVATE KEY-----\n", _BASE64_ALPHABET, 400),
)

# Preceding context for credentials, benign identifiers and arbitrary values in prose.
_SECRET_CONTEXTS = (
    'token = "',
    "API_KEY=",
    "password: ",
    '"client_secret": "',
    "Authorization: Bearer ",
    "export DB_PASSWORD='",
    "my access key is ",
    "client --password ",
    "<apiKey>",
)
_PASSWORD_CONTEXTS = (
    'password = "',
    'passphrase: "',
    "DB_PWD=",
    "client --password '",
    "<secret>",
)
_URL_CONTEXTS = ("postgres://app:", "https://build:")
_BENIGN_CONTEXTS = (
    "commit ",
    'sha256 = "',
    "checksum: ",
    '"etag": "',
    "uuid=",
    'public_key = "',
)
_NEUTRAL_CONTEXTS = (
    "",
    "as shown in ",
    "order number ",
    "see also the ",
    'name = "',
    "id: ",
)
# Short non-credential values that code and config files assign to secret-like names.
_LITERALS = "true false null None nil yes no str string int Bearer Basic RS256 = { [ | ...".split()
_PATHS = (
    "",
    "",
    "",
    "src/main.py",
    ".env",
    "deploy/config.yaml",
    "docs/usage.md",
    "tests/data.py",
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings, alternating between false positives and secrets.

    The output columns are ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    """
    random = Random(seed)
    rows = []
    for i in range(count):
        value, contexts = (_generate_secret if i % 2 else _generate_false_positive)(
            random
        )
        rows.append(
            {
                "value": value.upper() if random.random() < 0.1 else value,
                "before": f"{_random_pronounceable_word(random, 3)} {random.choice(contexts)}",
                "after": f" {' '.join(random.choices(DICTIONARY_WORDS, k=3))}",
                "path": random.choice(
                    _PATHS + ((".env",) if i % 2 else ("yarn.lock",))
                ),
                "is_secret": bool(i % 2),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_secret(random: Random) -> tuple[str, tuple[str, ...]]:
    prefix, alphabet, length = random.choice(_PREFIXED_FORMATS)
    extra_chars = random.choice(
        ("", digits, digits + "!#%*_", digits + "!#%&*+,-.;=?_")
    )
    password = _random_string(
        random, ascii_letters + extra_chars, random.randint(10, 24)
    )
    short_password = _random_string(
        random, _ALPHANUMERIC + extra_chars, random.randint(4, 9)
    )
    return random.choice(
        (
            (
                prefix + _random_string(random, alphabet, length),
                _SECRET_CONTEXTS + _NEUTRAL_CONTEXTS,
            ),
            (
                _random_string(random, _HEX, random.choice((24, 32, 40, 64))),
                _SECRET_CONTEXTS,
            ),
            (
                _random_string(random, _BASE64_ALPHABET, random.randint(20, 64)),
                _SECRET_CONTEXTS,
            ),
            (password, _SECRET_CONTEXTS),
            (
                random.choice((password, _random_string(random, _HEX, 32))),
                _URL_CONTEXTS,
            ),
            (short_password, _PASSWORD_CONTEXTS + _SECRET_CONTEXTS),
            (_generate_passphrase(random), _PASSWORD_CONTEXTS),
        )
    )


def _generate_passphrase(random: Random) -> str:
    words = [
        _random_pronounceable_word(random, random.randint(1, 3))
        for _ in range(random.randint(2, 6))
    ]
    leetspeak_word = words[0].title().translate(str.maketrans("aeio", "4310"))
    words_with_number = [*words, str(random.randrange(100))]
    return " ".join(
        random.choice((words, words_with_number, [leetspeak_word, *words[1:]]))
    )


def _generate_false_positive(random: Random) -> tuple[str, tuple[str, ...]]:
    words = random.choices(DICTIONARY_WORDS, k=random.randint(2, 5))
    placeholder = random.choice(
        ("x" * 32, "0" * 32, "*" * 32, digits * 4, ascii_lowercase)
    )
    prefix = random.choice(("", random.choice(_PREFIXED_FORMATS)[0]))
    reference_format = random.choice(
        ("${%s}", "{{%s}}", "<%s>", "os.environ[%s]", "self.%s()")
    )
    message = [*random.choices(MESSAGE_WORDS, k=random.randint(1, 5)), words[0]]
    message += [
        _random_pronounceable_word(random, 2)
        for _ in range(random.randrange(len(message) - 1))
    ]
    random.shuffle(message)
    # The token embedded in this message is detected as a separate candidate.
    token_message = random.choices(MESSAGE_WORDS, k=random.randint(5, 10))
    token_message.insert(
        random.randint(1, 5),
        _random_string(random, _ALPHANUMERIC, random.randint(20, 44)),
    )
    sentence = " ".join(random.choice((message, message, token_message))).capitalize()
    short_value = random.choice(
        (random.choice(_LITERALS), words[0], str(random.randrange(4000)))
    )
    word = random.choice(
        (_random_pronounceable_word(random, random.randint(1, 2)), token_message[0])
    )
    non_secret_contexts = _BENIGN_CONTEXTS + _NEUTRAL_CONTEXTS
    mixed_contexts = _SECRET_CONTEXTS + _NEUTRAL_CONTEXTS
    return random.choice(
        (
            (
                _random_string(random, _HEX, random.choice((32, 40, 64))),
                _BENIGN_CONTEXTS,
            ),
            (
                _random_string(random, _HEX, random.choice((32, 40, 64))),
                _NEUTRAL_CONTEXTS,
            ),
            (
                "-".join(
                    _random_string(random, _HEX, size) for size in (8, 4, 4, 4, 12)
                ),
                non_secret_contexts,
            ),
            (
                _random_string(random, _BASE64_ALPHABET, random.randint(28, 300)),
                non_secret_contexts,
            ),
            (
                _random_string(random, digits, random.randint(20, 30)),
                non_secret_contexts,
            ),
            (random.choice("_-/.").join(words), mixed_contexts),
            ("".join(word.title() for word in words), mixed_contexts),
            (_random_pronounceable_word(random, random.randint(4, 12)), mixed_contexts),
            (reference_format % "_".join(words).upper(), mixed_contexts),
            (prefix + placeholder[: random.randint(8, 32)], mixed_contexts),
            (sentence, _PASSWORD_CONTEXTS + _SECRET_CONTEXTS),
            (short_value, _PASSWORD_CONTEXTS + _SECRET_CONTEXTS),
            (random.choice((word, word.title())), _SECRET_CONTEXTS),
            ("{{ %s }}" % "_".join(words), _PASSWORD_CONTEXTS + _SECRET_CONTEXTS),
            *[
                (setting, mixed_contexts)
                for setting in _generate_config_values(random, words)
            ],
        )
    )


def _generate_config_values(random: Random, words: list[str]) -> tuple[str, ...]:
    """Generate values often stored next to a credential: a file path, an expiry and a version."""
    folders = [
        random.choice((word, _random_string(random, ascii_lowercase + "_", 4)))
        for word in words
    ]
    version = ".".join(str(random.randrange(30)) for _ in range(3))
    return (
        random.choice(("/", "./", "~/."))
        + "/".join(folders)
        + random.choice((".pem", ".p12")),
        datetime.fromtimestamp(random.randrange(2**31), UTC).isoformat(),
        version + random.choice(("-rc1", "-alpha.2", "+build7")),
    )


def _random_string(random: Random, alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))


def _random_pronounceable_word(random: Random, num_syllables: int) -> str:
    return "".join(
        _random_string(random, "bcdghlmnrstw", random.randint(1, 3))
        + random.choice("aeiou")
        for _ in range(num_syllables)
    )
