"""Regex rules for secret detection."""

import hashlib
import json
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule: a Java regex matched left to right without overlaps.

    Capture group ``group`` holds the secret and must end where the match ends. Matches must be
    non-empty. A match whose secret is shorter than ``min_length`` is discarded but still consumes
    its input. The reported span covers the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A version identifier derived from a hash of all the rule's fields."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()
        return f"{self.kind}@{digest[:16]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private key headers, JWTs, bearer tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[\w.%+-]++:([\w.%+!$*~=-]++)(?=@)", group=1),
)
