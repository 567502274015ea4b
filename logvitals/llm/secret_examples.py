"""Synthetic training data for the secret tagger: random secrets and hard negatives inserted into corpus excerpts."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from logvitals.llm import tasks

_EXCERPT_CHARACTERS = 240
_ALPHABETS = {
    "digits": string.digits,
    "letters": string.ascii_lowercase,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "upper": string.ascii_uppercase + string.digits,
    "lower": string.ascii_lowercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + string.digits * 2 + "!#$%@",
}
# In these templates, {alphabet:min-max} expands to random characters and {word} to a word from the excerpt.
# Credentials identifiable by their format alone.
_PREFIXED_SECRET_FORMATS = (
    "AKIA{upper:16-16}",
    "ASIA{upper:16-16}",
    "ghp_{mixed:36-36}",
    "glpat-{url:20-20}",
    "hf_{mixed:34-34}",
    "npm_{mixed:36-36}",
    "sk-{mixed:32-48}",
    "sk_live_{mixed:24-32}",
    "xoxb-{digits:11-12}-{digits:12-13}-{mixed:24-24}",
    "AIza{url:35-35}",
    "eyJ{mixed:17-33}.eyJ{mixed:30-70}.{url:43-43}",
)
# Values identifiable as secrets only from the preceding context.
_GENERIC_SECRET_FORMATS = (
    "{hex:16-64}",
    "{HEX:16-64}",
    "{mixed:10-44}",
    "{lower:12-32}",
    "{base64:20-43}=",
    "{typed:8-16}",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "client_secret",
    "auth_token",
    "db_password",
    "credential",
)
_NON_SECRET_NAMES = (
    "id",
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "version",
    "name",
    "host",
    "{word}",
)
_ASSIGNMENTS = (
    ("{}=", ""),
    ("{} = ", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
    ("--{} ", ""),
)
_SECRET_CONTEXTS = (
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
    ("the password is ", ""),
    ("postgres://{word}:", "@{word}.example.com"),
)
_PLACEHOLDERS = (
    "{word}",
    "null",
    "${{word}}",
    "<{word}>",
    "[REDACTED]",
    "********",
    "os.environ",
    "{digits:1-4}",
)
_HARD_NEGATIVES = (
    "{word}.{digits:2-2}@mail{digits:1-1}.example.com",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "+1 ({digits:3-3}) 555-{digits:4-4}",
    "{digits:3-4}-{digits:2-4}-{digits:2-4}",
    "{digits:5-19}",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "https://{word}.example.org/{word}/{lower:4-10}?page={digits:1-3}",
    "{word}_{word}({word}, {digits:1-2});",
    "getUserName({word})",
    "{word}{word}{word}{word}{word}",
    "{letters:14-24} {letters:14-24} {letters:14-40}",
    "v{digits:1-1}.{digits:1-2}, CC BY-NC 4.0",
    "the password {word} a token of the secret key",
    "{word}### {word}$$$ | {word}%%% {word}!! {word}*** {word}&&&",
)


class Example(NamedTuple):
    """A text and the ``(start, end)`` spans of its secrets, in code points."""

    text: str
    spans: Sequence[tuple[int, int]]


def sample_excerpts(documents: DataFrame, max_excerpts: int) -> list[str]:
    """Sample up to ``max_excerpts`` short excerpts, one per document, choosing documents and offsets by hash."""
    hashed = documents.select(xxhash64("doc_id", "text").alias("lot"), "text")
    sampled = hashed.where(pmod("lot", max(documents.count(), 1)) < 2 * max_excerpts)
    start = (
        pmod(F.hash("lot"), greatest(length("text") - _EXCERPT_CHARACTERS, lit(1))) + 1
    )
    excerpts = sampled.select(
        "lot",
        substring(tasks.sanitise_text(), start, _EXCERPT_CHARACTERS).alias("excerpt"),
    )
    return [
        row.excerpt for row in excerpts.orderBy("lot").limit(max_excerpts).collect()
    ]


def generate_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples: mostly prose with up to two insertions, plus config files with one per line."""
    rng = Random(seed)
    word_lists = [
        words for excerpt in excerpts if len(words := excerpt.split(" ")) > 1
    ] or [["plain", "Text."]]
    return [
        _generate_example(word_lists[i % len(word_lists)], rng) for i in range(count)
    ]


def _generate_example(words: Sequence[str], rng: Random) -> Example:
    is_config = rng.random() < 0.25
    is_uppercase = rng.random() < 0.1
    parts = (
        []
        if is_config
        else [(word.upper() if is_uppercase else word, "", "") for word in words]
    )
    for _ in range(rng.randint(2, 6) if is_config else rng.randint(0, 2)):
        parts.insert(
            rng.randint(0, len(parts)),
            tuple(
                _fill_template(template, words, rng)
                for template in _sample_insertion(rng)
            ),
        )
    text, spans = "", []
    for prefix, secret, suffix in parts:
        text += ("\n" if is_config else " ") * bool(text) + prefix
        if secret:
            spans.append((len(text), len(text) + len(secret)))
        text += secret + suffix
    return Example(text, spans)


def _sample_insertion(rng: Random) -> tuple[str, str, str]:
    """Sample ``(prefix, secret, suffix)`` templates. The secret is empty for a negative example."""

    def sample_assignment(names: Sequence[str]) -> tuple[str, str]:
        name, (prefix, suffix) = rng.choice(names), rng.choice(_ASSIGNMENTS)
        return (
            prefix.format(
                name.upper() if name.isidentifier() and rng.random() < 0.3 else name
            ),
            suffix,
        )

    draw = rng.random()
    if draw < 0.15:
        return "", rng.choice(_PREFIXED_SECRET_FORMATS), ""
    if draw < 0.5:
        prefix, suffix = (
            sample_assignment(_SECRET_NAMES)
            if draw < 0.42
            else rng.choice(_SECRET_CONTEXTS)
        )
        return (
            prefix,
            rng.choice(
                _GENERIC_SECRET_FORMATS
                if rng.random() < 0.8
                else _PREFIXED_SECRET_FORMATS
            ),
            suffix,
        )
    if draw < 0.7:
        names, values = (
            (_NON_SECRET_NAMES, _GENERIC_SECRET_FORMATS[:2] + _HARD_NEGATIVES[:7])
            if draw < 0.62
            else (_SECRET_NAMES, _PLACEHOLDERS)
        )
        prefix, suffix = sample_assignment(names)
        return prefix + rng.choice(values), "", suffix
    return rng.choice(_HARD_NEGATIVES), "", ""


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    def expand_field(match: re.Match) -> str:
        if match[1] is None:
            return rng.choice(words).strip(".,")
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"\{word\}|\{(\w+):(\d+)-(\d+)\}", expand_field, template)
