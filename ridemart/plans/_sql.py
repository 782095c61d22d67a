"""DuckDB spellings of the parsing rules, used to state reports as plain SQL.

The SQL constants beside each report are an independent statement of what
it returns: the test suite runs them in DuckDB over the same tables and
compares the results with the Spark job.
"""

from __future__ import annotations

# ASCII white space as a regular-expression class.
WS = r"[\t\n\v\f\r ]"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def us_date(x: str) -> str:
    pat = r"^[ \t]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[^0-9]|$)"
    y = f"regexp_extract({x}, '{pat}', 3)"
    m = f"regexp_extract({x}, '{pat}', 1)"
    d = f"regexp_extract({x}, '{pat}', 2)"
    return (
        f"(CASE WHEN regexp_matches({x}, '{pat}') AND {y} <> '0000' "
        f"THEN try_cast({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END)"
    )


def compact_date(x: str) -> str:
    pat = r"^[0-9]{8}(?:[^0-9]|$)"
    return (
        f"(CASE WHEN regexp_matches({x}, '{pat}') AND substr({x}, 1, 4) <> '0000' "
        f"THEN try_cast(substr({x}, 1, 4) || '-' || substr({x}, 5, 2) || '-' || substr({x}, 7, 2) AS DATE) END)"
    )


def weekday(d: str) -> str:
    return f"dayname({d})"


def lenient_int(x: str) -> str:
    pat = r"^[+-]?[0-9]+(?:\.[0-9]*)?$"
    return (
        f"(CASE WHEN regexp_matches({x}, '{pat}') "
        f"THEN try_cast(regexp_extract({x}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
    )


def band(h: str) -> str:
    v = f"((CAST({h} AS BIGINT) + 5) // 10 * 10)"
    return f"(CASE WHEN {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END)"


def humidity(x: str) -> str:
    return band(lenient_int(x))


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def code(x: str) -> str:
    return f"nullif(translate({trim_ws(x)}, '{LOWER}', '{UPPER}'), '')"


def district(x: str) -> str:
    pat = f",{WS}*([A-Za-z]{{2}}){WS}*$"
    return f"nullif(translate(regexp_extract({x}, '{pat}', 1), '{LOWER}', '{UPPER}'), '')"


def hour(x: str) -> str:
    h12 = r"^(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$"
    h24 = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"
    lead = f"CAST(regexp_extract({x}, '^([0-9]+)', 1) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_matches({x}, '{h12}') "
        f"THEN {lead} % 12 + CASE WHEN {x} LIKE '% PM' THEN 12 ELSE 0 END "
        f"WHEN regexp_matches({x}, '{h24}') THEN {lead} END)"
    )


def precip(x: str) -> str:
    return (
        f"(CASE WHEN {x} = 'T' THEN 'trace' "
        rf"WHEN regexp_matches({x}, '^0+(?:\.0+)?$') THEN 'dry' "
        rf"WHEN regexp_matches({x}, '^[0-9]+(?:\.[0-9]+)?$') THEN 'wet' "
        f"ELSE 'unknown' END)"
    )


def wet(x: str) -> str:
    return f"({precip(x)} = 'wet')"


def blank(x: str) -> str:
    return f"({x} IS NOT NULL AND regexp_matches({x}, '^{WS}*$'))"
