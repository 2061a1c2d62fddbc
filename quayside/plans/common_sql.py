"""DuckDB SQL fragments shared by the reference queries."""


def parse_double(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?') THEN ({expr})::DOUBLE END"


def parse_integer(expr: str, data_type: str = "INT") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.0+)?') THEN TRY_CAST({expr} AS {data_type}) END"


def known(expr: str) -> str:
    """Build SQL that maps NaN to null. DuckDB may optimize away ``isnan`` using Parquet statistics, which omit NaN."""
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def body_field(name: str) -> str:
    return f"nullif(TRY(body ->> '{name}'), '')"


def trim_to_null(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"nullif(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def json_file_records(folder: str) -> str:
    """Build a subquery that unnests a stored folder's JSON object arrays into ``file_id``, ``pos`` and ``record``."""
    return f"""(
    SELECT file_id, unnest(range(len(records))) AS pos, unnest(records) AS record
    FROM (SELECT file_id, TRY(json_extract(decode(content), '$[*]')) AS records FROM stored_files
          WHERE folder = '{folder}' AND ends_with(file_name, '.json'))
    WHERE list_bool_and([json_type(each) = 'OBJECT' FOR each IN records]))"""
