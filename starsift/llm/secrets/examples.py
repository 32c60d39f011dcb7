"""Generate training data from an unlabelled corpus by injecting synthetic credentials.

All values are randomly generated. Benign look-alikes are also injected as hard negatives, so the
tagger learns to use a token's context as well as its shape.
"""

import string
from random import Random

from starsift.llm.secrets.patterns import Span

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# Config keys and variable names that typically hold credentials, followed by ones that do not.
_SECRET_NAMES = (
    """password passwd pwd pass passphrase secret token api_key apikey apiKey auth
    access_key access_token auth_token client_secret private_key secret_key db_password
    credentials session_key signing_key""".split()
)
_BENIGN_NAMES = (
    """id name user host port version request_id commit checksum etag path mode title
    timeout region build color count""".split()
)

_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "--{} {}",
)
_SECRET_PHRASES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://admin:{}@db.example.com/main",
    "https://user:{}@example.org/",
    "the password is {}",
    "use the key {} to sign in",
    "<password>{}</password>",
)
_BENIGN_PHRASES = (
    "the password is required",
    "reset your password today",
    "a token of thanks",
    "the secret of success",
    "password = None",
    'token = os.environ["TOKEN"]',
    "api_key: ${API_KEY}",
    "secret = read_secret()",
    "password: ********",
)


def inject_secrets(
    text: str, known_spans: list[Span], rng: Random, num_secrets: int = 2
) -> tuple[str, list[tuple[int, int]]]:
    """Insert ``num_secrets`` credentials and twice as many hard negatives at word boundaries.

    Returns the new text and its secret spans: the injected ones plus the shifted ``known_spans``.
    """
    words = text.split() or ["example"]
    snippets = [_random_secret_snippet(rng, words) for _ in range(num_secrets)]
    snippets += [
        (_random_benign_snippet(rng, words), "", "") for _ in range(2 * num_secrets)
    ]
    positions = sorted(
        text.rfind(" ", 0, rng.randint(0, len(text))) + 1 for _ in snippets
    )
    rng.shuffle(snippets)

    result, spans, cursor = "", [], 0
    for pos, (prefix, secret, suffix) in [
        *zip(positions, snippets),
        (len(text), ("", "", "")),
    ]:
        shift = len(result) - cursor
        spans += [
            (start + shift, end + shift)
            for _, start, end in known_spans
            if cursor <= start < pos
        ]
        result += text[cursor:pos] + prefix
        if secret:
            spans.append((len(result), len(result) + len(secret)))
        result += secret + suffix + rng.choice(" \n")
        cursor = pos
    return result, spans


def _random_secret_snippet(rng: Random, words: list[str]) -> tuple[str, str, str]:
    """Generate a credential in context as ``(prefix, secret, suffix)``."""
    style = rng.random()
    if style < 0.25:
        return "", _random_provider_key(rng), rng.choice(["", "", ".", ","])
    if style < 0.45:
        template = rng.choice(_SECRET_PHRASES)
    else:
        template = _random_assignment(rng, _SECRET_NAMES, "{}")
    prefix, _, suffix = template.partition("{}")
    return prefix, _random_secret_value(rng, words), suffix


def _random_provider_key(rng: Random) -> str:
    """Generate an API key or token that is recognizable by its format alone."""
    return rng.choice(
        [
            rng.choice(
                ["ghp_", "gho_", "glpat-", "sk_live_", "sk-", "hf_", "npm_", "AIza"]
            )
            + _random_string(rng, _BASE62, 20, 48),
            "AKIA"
            + _random_string(rng, string.ascii_uppercase + string.digits, 16, 16),
            f"xoxb-{_random_string(rng, string.digits, 10, 13)}-{_random_string(rng, _BASE62, 24, 24)}",
            "eyJ" + ".".join(_random_string(rng, _BASE62, 20, 60) for _ in range(3)),
            _random_string(rng, _BASE62, 28, 64),
        ]
    )


def _random_secret_value(rng: Random, words: list[str]) -> str:
    word = "".join(filter(str.isalpha, rng.choice(words)))[:12] or "pass"
    symbol = rng.choice(["", "", "!", "_", "#"])
    return rng.choice(
        [
            _random_provider_key(rng),
            _random_string(rng, rng.choice([_HEX, _HEX, _HEX.upper()]), 16, 64),
            _random_string(rng, _BASE62, 8, 24),
            _random_string(rng, _BASE62 + "+/", 24, 44) + rng.choice(["", "=", "=="]),
            word.title() + symbol + _random_string(rng, string.digits, 2, 4),
            _random_uuid(rng),
        ]
    )


def _random_benign_snippet(rng: Random, words: list[str]) -> str:
    def digits(length: int) -> str:
        return _random_string(rng, string.digits, length, length)

    first, second = (
        "".join(filter(str.isalpha, w))[:12] for w in rng.choices(words, k=2)
    )
    value = rng.choice(
        [
            _random_uuid(rng),
            _random_string(rng, _HEX, 7, 40),
            digits(rng.randint(1, 19)),
            ".".join(str(rng.randrange(256)) for _ in range(rng.randint(2, 4))),
            f"+1 ({digits(3)}) {digits(3)}-{digits(4)}",
            f"20{digits(2)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}",
            f"{first}{digits(rng.randint(0, 3))}@{second}.example.com",
            f"https://example.com/{first}/{digits(4)}?page={digits(1)}",
            f"get{first.title()}{second.title()}By{rng.choice(['Id', 'Name', 'Utf8'])}",
            first,
        ]
    )
    return rng.choice(
        [
            value,
            value,
            _random_assignment(rng, _BENIGN_NAMES, value),
            rng.choice(_BENIGN_PHRASES),
        ]
    )


def _random_assignment(rng: Random, names: list[str], value: str) -> str:
    name = rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper()]), value
    )


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_uuid(rng: Random) -> str:
    return "-".join(
        _random_string(rng, _HEX, length, length) for length in (8, 4, 4, 4, 12)
    )
