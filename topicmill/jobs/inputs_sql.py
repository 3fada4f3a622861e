"""DuckDB SQL fragments shared by the jobs' reference queries."""

SPACE_CHARS = r"\s\v\x{85}\pZ"


def strip(expr: str) -> str:
    """Build SQL that trims Unicode whitespace from ``expr``, treating null as an empty string."""
    return f"regexp_replace(coalesce({expr}, ''), '^[{SPACE_CHARS}]+|[{SPACE_CHARS}]+$', '', 'g')"


def whole(table: str, key: str, dims: int) -> str:
    """Build a query for the rows whose ``vec`` has exactly ``dims`` values, all finite."""
    return f"""
    SELECT {key}, vec::DOUBLE[] AS vec FROM {table}
    WHERE len(vec) = {dims} AND len(list_filter(vec, lambda v: isfinite(v))) = {dims}"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"((({value})::UBIGINT * {factor}::UBIGINT) & 4294967295)"


def _rotate_left(value: str, bits: int) -> str:
    return f"(((({value}) << {bits}) | (({value}) >> {32 - bits})) & 4294967295)"


def term_hashes(source: str) -> str:
    """Build a query for each distinct ``term`` and its signed 32-bit MurmurHash3 (seed 42)."""
    block = " + ".join(
        f"coalesce(bytes[4 * i + {offset + 1}], 0) * {256**offset}"
        for offset in range(4)
    )
    # The multipliers, rotations and shifts are the standard MurmurHash3 constants.
    mixed_block = _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )
    mixed_hash = (
        f"(({_rotate_left('xor(h, k)', 13)} * 5 + {0xE6546B64}) & 4294967295)::UBIGINT"
    )
    return f"""
    SELECT term, strlen(term) AS n,
           [('0x' || hex(encode(term))[2 * i + 1 : 2 * i + 2])::UBIGINT FOR i IN range(n)] AS bytes,
           [{mixed_block}::UBIGINT FOR i IN range(n // 4 + 1)] AS words,
           list_reduce([42::UBIGINT] || words[: n // 4], lambda h, k: {mixed_hash}) AS h0,
           xor(xor(h0, words[-1]), n::UBIGINT) AS h1,
           {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
           {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
           xor(h3, h3 >> 16)::BIGINT - (h3 >> 31)::BIGINT * 4294967296 AS hash
    FROM (SELECT DISTINCT term FROM {source})"""


ONE_LINE_BODY = rf"regexp_replace({strip('body')}, '\r\n|\r|\n', ' ', 'g')"

GENERAL_STOP_WORDS = f"""
    SELECT {strip("raw_line")} AS word FROM stop_lines WHERE list_name = 'general' AND word <> ''"""

LINE_WORDS_CTE = f"""
line_words AS (
    SELECT line_no, regexp_extract_all(coalesce(tokens, ''), '[^{SPACE_CHARS}]+') AS words
    FROM review_tokens)"""

TERM_WEIGHTS_CTE = r"""
line_terms AS (
    SELECT line_no, regexp_extract_all(lower(coalesce(tokens, '')), '[\pL\pN_]{2,}') AS terms
    FROM review_tokens),
counts AS (
    SELECT line_no, term, count(*) AS tf
    FROM (SELECT line_no, unnest(terms) AS term FROM line_terms) GROUP BY ALL),
terms AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(*) AS df,
           sum(tf)::BIGINT AS n_occurrences, (SELECT count(*) FROM review_tokens) AS n_lines,
           ln((1 + (SELECT count(*) FROM review_tokens)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term),
weights AS (
    SELECT line_no, term, term_id, tf,
           tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY line_no)) AS weight
    FROM counts JOIN terms USING (term))"""

ASSIGNMENTS_CTE = f"""
vectors AS ({whole("stored_vectors", "doc_id", 100)}),
centers AS ({whole("saved_centers", "center_id", 100)}),
assigned AS (
    SELECT doc_id, v.vec, center_id, sq_distance
    FROM vectors v, LATERAL (
        SELECT center_id, list_distance(v.vec, c.vec) ** 2 AS sq_distance
        FROM centers c ORDER BY sq_distance, center_id LIMIT 1))"""

CONTINGENCY_CTE = """
cells AS (
    SELECT run_name, file_name[1] AS class_name, prediction, count(*) AS n
    FROM run_predictions WHERE prediction IS NOT NULL GROUP BY ALL)"""
