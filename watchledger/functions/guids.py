"""SQL expressions for parsing a server's item identifier (guid).

A guid has the format ``<19 characters><agent>://<key>?<anything>``. Its *address* is
``agent://key``, and its *link* is the address lowercased and optionally stripped of accents. The
link is the join key: a view and a play that share one refer to the same movie or episode.
"""

from watchledger.functions.accents import strip_accents

PREFIX_LENGTH = 19

# Metadata agents whose keys the tracker also uses as external ids.
KNOWN_AGENTS = ("imdb", "themoviedb", "thetvdb")

_SCHEME_PATTERN = f"(?:{'|'.join(KNOWN_AGENTS)})://"


def normalize_id(text: str, ignore_accents: bool = False) -> str:
    """Normalize an address or external id for comparison."""
    return strip_accents(f"lower({text})") if ignore_accents else f"lower({text})"


def extract_link(guid: str, ignore_accents: bool = False) -> str:
    return normalize_id(extract_address(guid), ignore_accents)


def extract_address(guid: str) -> str:
    """Extract a guid's address; null unless its first ``//`` follows ``<prefix><agent>:``."""
    before_query = f"substring_index({guid}, '?', 1)"
    before_slashes = f"substring_index({before_query}, '//', 1)"
    is_valid = (
        f"contains({before_query}, '//') and endswith({before_slashes}, ':') "
        f"and length({before_slashes}) > {PREFIX_LENGTH + 1}"
    )
    return f"if({is_valid}, substr({before_query}, {PREFIX_LENGTH + 1}), null)"


def extract_agent(link: str) -> str:
    return f"substring_index({link}, '://', 1)"


def extract_key(link: str) -> str:
    return f"substr({link}, instr({link}, '://') + 3)"


def has_known_agent(link: str) -> str:
    """Check whether a link has a known agent and so could match a play. Never null."""
    return f"coalesce({extract_agent(link)} in {KNOWN_AGENTS}, false)"


def extract_token_prefixes(guid: str) -> str:
    """Extract each distinct substring from a known ``agent://`` to just before the next ``?``."""
    return rf"array_distinct(regexp_extract_all({guid}, r'(?=({_SCHEME_PATTERN}[^?]*)\?)', 1))"


def extract_token_span(guid: str) -> str:
    """Extract the substring that can contain a token: first known agent through last ``?``."""
    return rf"regexp_extract({guid}, r'(?s){_SCHEME_PATTERN}.*\?', 0)"
