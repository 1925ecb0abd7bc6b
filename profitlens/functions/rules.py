"""Business rule tables of the model, as ordered SQL ``CASE`` expressions.

Each rule is a small fixed table, so it is written as a column expression
rather than joined as a lookup: no shuffle, no broadcast, and Catalyst folds it
into the surrounding projection.  The ``*_sql`` builders return SQL text; the
Column helpers wrap that text with ``F.expr`` and take a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitlens.functions.columns import sql_ident, sql_literal, strip_ws_sql

# Invoice service labels (normalised to upper case) and the carrier each belongs to.
SERVICE_ALIASES = {
    "COLISSIMO": "La Poste",
    "LA POSTE": "La Poste",
    "DELIVENGO": "La Poste",
    "MY DELIVENGO": "La Poste",
    "CHRONOPOST": "Chronopost",
    "DHL": "DHL",
    "DHL EXPRESS": "DHL",
    "UPS": "UPS",
    "UPS STANDARD": "UPS",
    "FEDEX": "FedEx",
    "COLIS PRIVE": "Colis Privé",
    "COLIS PRIVÉ": "Colis Privé",
    "POSTES CANADA": "Postes Canada",
    "CANADA POST": "Postes Canada",
}

UNKNOWN_CARRIER = "INCONNU"

# Carrier attributes: service level and whether the integration is active.
CARRIER_ATTRIBUTES = {
    "La Poste": ("Standard", True),
    "Colis Privé": ("Standard", True),
    "Postes Canada": ("Standard", True),
    "Chronopost": ("Express", True),
    "DHL": ("Express", True),
    "FedEx": ("Express", True),
    "UPS": ("Express", True),
    UNKNOWN_CARRIER: ("-", False),
}

# ISBN registration-group prefixes (hyphens removed) and the book language they give.
ISBN_LANGUAGE_PREFIXES = [
    ("9782", "FR"),
    ("97910", "FR"),
    ("9780", "EN"),
    ("9781", "EN"),
    ("9783", "DE"),
    ("97884", "ES"),
    ("97888", "IT"),
]
OTHER_LANGUAGE = "OTHER"

# Reporting channels with their sort order.
CHANNEL_SORT = {"B2C": 1, "B2B": 2, "Marketplaces": 3, "Shop": 4, "Other": 99}
B2C_SOURCES = ("WEBSITE",)
B2B_SOURCES = ("PRO_WEBSITE",)
MARKETPLACE_PREFIXES = ("AMAZON",)
MARKETPLACE_SOURCES = ("CULTURA", "RAKUTEN", "FNAC")
SHOP_SOURCES = ("BOUTIQUE",)
# Peer groups for cost benchmarks: Amazon merged, these sources kept apart, the rest pooled.
PEER_OWN_SOURCES = ("WEBSITE", "PRO_WEBSITE", "CULTURA", "RAKUTEN", "FNAC")
PEER_AMAZON = "AMAZON"
PEER_REST = "AUTRES"

# Currencies used by a single country, a hint of the destination.
SINGLE_COUNTRY_CURRENCIES = ("GBP", "CHF", "CAD", "JPY", "AUD", "USD")


def _case(pairs, otherwise: str) -> str:
    whens = " ".join(f"WHEN {cond} THEN {val}" for cond, val in pairs)
    return f"CASE {whens} ELSE {otherwise} END"


def carrier_from_tracking_sql(k: str) -> str:
    """Carrier of a normalised tracking key (SQL text); the first rule that holds wins."""
    n = f"length({k})"
    return _case([
        (f"{k} = ''", sql_literal(UNKNOWN_CARRIER)),
        (f"startswith({k}, '1Z')", "'UPS'"),
        (f"{n} = 13 AND startswith({k}, '6A')", "'La Poste'"),
        (f"startswith({k}, 'Q013')", "'Postes Canada'"),
        (f"{n} = 13 AND substr({k}, 1, 2) IN ('XW', 'XA', 'XS', 'XR')", "'Chronopost'"),
        (f"{n} = 18 AND {k} RLIKE '^[0-9]+$'", "'FedEx'"),
        (f"{n} = 12 AND {k} RLIKE '^[0-9]+$'", "'DHL'"),
        (f"startswith({k}, 'Z8') OR startswith({k}, '1C')", sql_literal("Colis Privé")),
        (f"{n} IN (8, 9) AND {k} RLIKE '^[0-9]+$'", sql_literal("Colis Privé")),
    ], sql_literal(UNKNOWN_CARRIER))


def carrier_from_service_sql(s: str) -> str:
    """Canonical carrier of an upper-cased invoice service label (SQL text)."""
    return _case([(f"{s} = {sql_literal(a)}", sql_literal(c)) for a, c in SERVICE_ALIASES.items()],
                 sql_literal(UNKNOWN_CARRIER))


def service_level_sql(c: str) -> str:
    return _case([(f"{c} = {sql_literal(name)}", sql_literal(level))
                  for name, (level, _) in CARRIER_ATTRIBUTES.items()], "'-'")


def carrier_active_sql(c: str) -> str:
    return f"({c} <> {sql_literal(UNKNOWN_CARRIER)})"


def isbn_key_sql(x: str) -> str:
    return "replace(" + strip_ws_sql("coalesce(" + x + ", '')") + ", '-', '')"


def language_sql(key: str) -> str:
    """Book language of an ISBN key (hyphens and padding already removed)."""
    return _case([(f"startswith({key}, {sql_literal(p)})", sql_literal(lang))
                  for p, lang in ISBN_LANGUAGE_PREFIXES], sql_literal(OTHER_LANGUAGE))


def _prefix_or_in(s: str, prefixes, names) -> str:
    parts = [f"startswith({s}, {sql_literal(p)})" for p in prefixes]
    if names:
        parts.append(f"{s} IN ({', '.join(sql_literal(n) for n in names)})")
    return "(" + " OR ".join(parts) + ")"


def channel_sql(s: str) -> str:
    """Reporting channel of a conformed source (SQL text); case-sensitive."""
    return _case([
        (f"{s} IN ({', '.join(sql_literal(x) for x in B2C_SOURCES)})", "'B2C'"),
        (f"{s} IN ({', '.join(sql_literal(x) for x in B2B_SOURCES)})", "'B2B'"),
        (_prefix_or_in(s, MARKETPLACE_PREFIXES, MARKETPLACE_SOURCES), "'Marketplaces'"),
        (f"{s} IN ({', '.join(sql_literal(x) for x in SHOP_SOURCES)})", "'Shop'"),
    ], "'Other'")


def channel_sort_sql(c: str) -> str:
    return _case([(f"{c} = {sql_literal(n)}", str(o)) for n, o in CHANNEL_SORT.items()], "99")


def peer_sql(s: str) -> str:
    return _case([
        (_prefix_or_in(s, MARKETPLACE_PREFIXES, ()), sql_literal(PEER_AMAZON)),
        (f"{s} IN ({', '.join(sql_literal(x) for x in PEER_OWN_SOURCES)})", s),
    ], sql_literal(PEER_REST))


def source_label_sql(s: str) -> str:
    return f"initcap(lower(replace({s}, '_', ' ')))"


def _named(fn, c: str) -> Column:
    if not isinstance(c, str):
        raise TypeError("pass a column name")
    return F.expr(fn(sql_ident(c)))


def carrier_from_tracking(key: str) -> Column:
    """Carrier inferred from the normalised tracking key column ``key``."""
    return _named(carrier_from_tracking_sql, key)


def carrier_from_service(normalised_service: str) -> Column:
    """Canonical carrier of the upper-cased service label column."""
    return _named(carrier_from_service_sql, normalised_service)


def service_level(carrier: str) -> Column:
    return _named(service_level_sql, carrier)


def carrier_active(carrier: str) -> Column:
    return _named(carrier_active_sql, carrier)


def isbn_key(isbn: str) -> Column:
    """ISBN without hyphens and surrounding white space; null becomes ''."""
    return _named(isbn_key_sql, isbn)


def language_of_isbn(isbn: str) -> Column:
    return F.expr(language_sql(isbn_key_sql(sql_ident(isbn))))


def channel_of(source: str) -> Column:
    """Reporting channel of a conformed source column; comparisons are case-sensitive."""
    return _named(channel_sql, source)


def channel_sort(channel: str) -> Column:
    return F.expr(f"CAST({channel_sort_sql(sql_ident(channel))} AS INT)")


def peer_of(source: str) -> Column:
    """Peer group used for cost benchmarks."""
    return _named(peer_sql, source)


def source_label(source: str) -> Column:
    """Display label: the source in title case, underscores read as spaces."""
    return _named(source_label_sql, source)
