"""Bank ownership, derived from the bank (``rssdid``), direct holder (``rssdhcd``) and top holder (``rssdhcr``) IDs."""

HOLDER_IDS = ("rssdid", "rssdhcd", "rssdhcr")


def known_id(column: str) -> str:
    """Return the ID, replacing the sentinel 0 (meaning "none") with null."""
    return f"nullif({column}, 0)"


# The holder as filed. 0 is treated as a regular ID, so all banks that filed 0 count as one firm.
FILED_HOLDER = "coalesce(rssdhcr, rssdid)"

# The direct and top-level known owners. A bank without a holder falls back to its own ID.
DIRECT_HOLDER = f"coalesce({known_id('rssdhcd')}, {known_id('rssdid')})"
TOP_HOLDER = (
    f"coalesce({known_id('rssdhcr')}, {known_id('rssdhcd')}, {known_id('rssdid')})"
)


def holder_changed(before: str, after: str) -> str:
    """Check whether a bank's holder changed. A null on either side, or on both, counts as a change."""
    return f"coalesce({before} != {after}, true)"
