"""Snippets for reference SQL (DuckDB dialect) that reads JSON fields with the jobs' typing rules.

A field declared as text keeps strings and gives the literal text of
numbers and booleans; integer fields accept only JSON integers that fit 32
bits; anything else is null, as Spark's ``from_json`` does.
"""


def json_int(doc: str, field: str) -> str:
    value = f"json_extract({doc}, '$.{field}')"
    return (f"CASE WHEN json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"AND CAST({value} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST({value} AS INTEGER) END")


def json_text(doc: str, field: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{field}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{field}') "
            f"WHEN json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract({doc}, '$.{field}') AS VARCHAR) END")


def json_double(doc: str, field: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({doc}, '$.{field}') AS DOUBLE) END")


def json_bool(doc: str, field: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{field}') = 'BOOLEAN' THEN CAST(json_extract({doc}, '$.{field}') AS BOOLEAN) END"


def json_size(doc: str, field: str) -> str:
    return (f"CAST(CASE WHEN json_type({doc}, '$.{field}') = 'ARRAY' "
            f"THEN json_array_length({doc}, '$.{field}') ELSE 0 END AS INTEGER)")


def fold_sql(expr: str) -> str:
    """Accent folding: ``strip_accents`` plus the letters it leaves alone."""
    return (f"replace(replace(replace(replace(replace(strip_accents({expr}), "
            f"'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O')")
