"""Shared fragments of the DuckDB reference queries kept beside the operators.

The reference queries restate each operator's rule in plain SQL over the raw
tables (registered as views under their own names).  Tests run them in DuckDB
and compare the results with the Spark operators.
"""

from __future__ import annotations

# Characters trimmed as surrounding white space: space, tab, line breaks, no-break spaces.
WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8239)"


def trimmed(expr: str) -> str:
    return f"trim({expr}, {WS})"


def tracking_key_sql(expr: str) -> str:
    return f"upper(trim(replace(coalesce({expr}, ''), chr(160), ' '), ' ' || chr(9)))"


def french_number_sql(expr: str, sqltype: str) -> str:
    cleaned = f"replace(replace(replace({expr}, ' ', ''), chr(160), ''), chr(8239), '')"
    return f"TRY_CAST(replace({cleaned}, ',', '.') AS {sqltype})"


def channel_sql(src: str) -> str:
    return (
        f"CASE WHEN {src} = 'WEBSITE' THEN 'B2C' WHEN {src} = 'PRO_WEBSITE' THEN 'B2B' "
        f"WHEN {src} LIKE 'AMAZON%' OR {src} IN ('CULTURA', 'RAKUTEN', 'FNAC') THEN 'Marketplaces' "
        f"WHEN {src} = 'BOUTIQUE' THEN 'Shop' ELSE 'Other' END"
    )


def peer_sql(src: str) -> str:
    return (
        f"CASE WHEN {src} LIKE 'AMAZON%' THEN 'AMAZON' "
        f"WHEN {src} IN ('WEBSITE', 'PRO_WEBSITE', 'CULTURA', 'RAKUTEN', 'FNAC') THEN {src} "
        f"ELSE 'AUTRES' END"
    )


def with_ctes(ctes: dict[str, str], body: str) -> str:
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


def msum(expr: str) -> str:
    """Money sum where an empty or all-null sum is 0."""
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(18,4))"


def ratio(num: str, den: str) -> str:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return f"CAST({num} AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE)"


def ratio0(num: str, den: str) -> str:
    """``num / den`` as a double; 0 when the denominator is 0 or null."""
    return f"coalesce(CAST({num} AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE), 0.0)"
