"""Regex rules for secret detection."""

import hashlib
import re
from dataclasses import astuple, dataclass

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of an ASCII regex `pattern`.

    `group` is the capture group containing the secret. Matches whose secret is shorter than `min_length` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest of the rule definition, so that any change triggers a rescan of every text with this rule."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return (start, end, secret_start, secret_end) for each match, as end-exclusive code point offsets."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            (*m.span(), *m.span(self.group))
            for m in matches
            if len(m[self.group] or "") >= self.min_length
        ]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented credential formats. Each starts with a literal prefix, which makes it cheap to search for.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", group=1, min_length=4),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
